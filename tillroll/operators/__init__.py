"""Analytics implemented as DataFrame transformations.

Unless documented otherwise, ``lines`` is the output of ``cleaning.clean_orders``. Monetary values
stay decimal throughout, so that sums do not depend on how the data is partitioned.
"""

"""Customer segment labels from recency, frequency and monetary scores."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, split

# Each rule is a label and its inclusive R, F and M score ranges. The first match wins.
SEGMENT_RULES = (
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (4, 5), (1, 5)),
    ("New Customers", (4, 5), (1, 2), (1, 5)),
    ("Potential Loyalists", (3, 5), (3, 5), (3, 5)),
    ("At Risk", (1, 2), (4, 5), (1, 5)),
    ("Cant Lose Them", (1, 2), (2, 5), (3, 5)),
    ("Lost", (1, 2), (1, 2), (1, 2)),
    ("Promising", (3, 5), (1, 2), (1, 2)),
    ("Needs Attention", (1, 5), (1, 5), (1, 5)),
)
SEGMENTS = tuple(rule[0] for rule in SEGMENT_RULES)


def rfm_segment(r_score: Column, f_score: Column, m_score: Column) -> Column:
    """Return the segment label for R, F and M scores from 1 to 5, or null if any score is null.

    Labels are precomputed for all 125 score combinations, so each row only needs an array lookup.
    """
    labels = {}
    for label, *ranges in SEGMENT_RULES:
        for scores in product(*[range(low, high + 1) for low, high in ranges]):
            labels.setdefault(scores, label)
    lookup = split(lit(",".join(labels[scores] for scores in sorted(labels))), ",")
    return get(lookup, (r_score - 1) * 25 + (f_score - 1) * 5 + (m_score - 1))

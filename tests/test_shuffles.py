"""Tests that bound each job's shuffle volume. All data is synthetic."""

import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

from tests import made_up
from tests.support import rows
from tillroll.jobs import publish
from tillroll.queries import inputs
from tillroll.queries.catalog import all_queries
from tillroll.sources.parquet import stream_parquet
from tillroll.streaming.lines import stream_customer_metrics

QUERIES = all_queries()
LINES, NAME_BYTES = 500, 4000


@contextmanager
def shuffled(spark):
    """Yield a counter populated on exit with the block's shuffle write ``bytes`` and ``rows``."""
    context = spark.sparkContext._jsc.sc()
    shuffle_write = Counter()

    def get_job_count() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.dagScheduler().numTotalJobs()

    first_job = get_job_count()
    yield shuffle_write
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo, range(first_job, get_job_count())
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            shuffle_write.update(
                bytes=stage.shuffleWriteBytes(), rows=stage.shuffleWriteRecords()
            )
    assert shuffle_write["rows"]


def write_wide_lines(data_dir) -> str:
    """Write ``LINES`` lines with incompressible names, plus five whitespace-padded duplicates.

    Two of the distinct lines differ only in product name.
    """
    rng = random.Random(1)
    names = [rng.randbytes(NAME_BYTES // 2).hex() for _ in range(LINES)]
    lines = [
        made_up.line(row_id=max(n, 1), product_name=name)
        for n, name in enumerate(names)
    ]
    padded = [line | {"city": " Milltown "} for line in lines[:5]]
    return made_up.write_tables(data_dir, order_lines=lines + padded)


def measure_shuffle_amplification(
    spark, data_dir, name: str, returned: int = LINES
) -> float:
    """Return the ratio of a query's shuffle bytes to the text size from ``write_wide_lines``."""
    with shuffled(spark) as shuffle_write:
        assert len(rows(QUERIES[name](spark, write_wide_lines(data_dir)))) == returned
    return shuffle_write["bytes"] / (LINES * NAME_BYTES)


def test_cleaning_shuffles_only_duplicate_candidates(spark, tmp_path):
    assert measure_shuffle_amplification(spark, tmp_path, "clean_orders") < 0.2


def test_cube_does_not_shuffle_ids_once_per_grouping_set(spark, tmp_path):
    lines = [
        made_up.line(row_id=n, order_id=f"O{n // 2}", region="EW"[n % 2])
        for n in range(2000)
    ]
    data_dir = made_up.write_tables(tmp_path, order_lines=lines)
    with shuffled(spark) as shuffle_write:
        counts = rows(QUERIES["dashboard_cube"](spark, data_dir), "orders", "customers")
    assert counts == [(1000, 1)] * 24
    assert shuffle_write["rows"] < 5 * len(lines)


def test_product_pairs_are_ranked_before_join(spark, cluster_like, tmp_path):
    lines = [
        made_up.line(order_id=f"O{n // 80}", product_id=f"P{n}") for n in range(400)
    ]
    data_dir = made_up.write_tables(tmp_path, order_lines=lines)
    with shuffled(spark) as shuffle_write:
        actual = rows(
            QUERIES["bought_together"](spark, data_dir),
            "shared_orders",
            "confidence",
            "lift",
        )
    assert actual == [(1, 1.0, 5.0)] * 4000
    assert shuffle_write["rows"] < 2.2 * 400 * 79


def test_cleaning_stream_shuffles_only_duplicate_candidates(spark, tmp_path):
    assert measure_shuffle_amplification(spark, tmp_path, "stream_clean_orders") < 0.2


def test_enrichment_with_few_orders_avoids_full_shuffle(spark, tmp_path):
    assert measure_shuffle_amplification(spark, tmp_path, "orders_enriched") < 0.2


def test_deduplication_avoids_shuffling_unique_rows(spark, tmp_path):
    assert measure_shuffle_amplification(spark, tmp_path, "drop_duplicate_rows") < 0.2


def test_null_counts_avoid_full_shuffle(spark, tmp_path):
    assert (
        measure_shuffle_amplification(spark, tmp_path, "null_counts", returned=0) < 0.2
    )


def test_unsorted_export_avoids_full_shuffle(spark, tmp_path):
    assert measure_shuffle_amplification(spark, tmp_path, "write_csv") < 0.2


def test_column_selection_avoids_full_shuffle(spark, tmp_path):
    assert measure_shuffle_amplification(spark, tmp_path, "select_known_columns") < 0.2


def test_sort_shuffles_lines_once(spark, tmp_path):
    assert measure_shuffle_amplification(spark, tmp_path, "sort_by_order_date") < 1.2


def test_extract_join_avoids_full_shuffle(spark, cluster_like, tmp_path):
    assert measure_shuffle_amplification(spark, tmp_path, "dashboard_data") < 0.2


def test_feature_stage_avoids_full_shuffle(spark, cluster_like, tmp_path):
    assert (
        measure_shuffle_amplification(spark, tmp_path, "feature_job", returned=45) < 0.2
    )


def test_publishing_all_tables_avoids_shuffling_stored_lines(
    spark, cluster_like, tmp_path
):
    lines = inputs.create_line_table(spark, write_wide_lines(tmp_path / "data")).read()
    with shuffled(spark) as shuffle_write:
        table_names = publish.run_stages(
            publish.Analysis(lines), str(tmp_path / "published")
        )
    assert set(table_names) >= set(publish.TABLE_SORT_KEYS)
    assert shuffle_write["bytes"] < 0.2 * LINES * NAME_BYTES


def test_enrichment_without_broadcast_avoids_full_shuffle(
    spark, cluster_like, tmp_path
):
    assert measure_shuffle_amplification(spark, tmp_path, "orders_enriched") < 0.2


def test_customer_stream_excludes_names_from_state_store(spark, tmp_path, output):
    rng = random.Random(2)
    names = [rng.randbytes(NAME_BYTES // 2).hex() for _ in range(LINES)]
    lines = [made_up.line(row_id=n, customer_name=name) for n, name in enumerate(names)]
    data_dir = made_up.write_tables(tmp_path / "data", order_lines=lines + lines[:5])
    raw = stream_parquet(
        spark, f"{data_dir}/order_lines.parquet", made_up.SCHEMAS["order_lines"]
    )
    metrics = stream_customer_metrics(raw, output).result()
    assert rows(metrics, "frequency", "monetary") == [(1, 100.0)] * LINES
    state_files = [
        file for file in Path(output, "checkpoint/state").rglob("*") if file.is_file()
    ]
    assert (
        0 < sum(file.stat().st_size for file in state_files) < 0.2 * LINES * NAME_BYTES
    )


def test_customer_sampling_avoids_shuffling_sampled_lines(
    spark, cluster_like, tmp_path
):
    rng = random.Random(3)
    names = [(n, rng.randbytes(5 * NAME_BYTES).hex()) for n in range(LINES)]
    lines = [
        made_up.line(row_id=n, customer_id=str(n), product_name=p) for n, p in names
    ]
    data_dir = made_up.write_tables(tmp_path, order_lines=lines)
    with shuffled(spark) as shuffle_write:
        sample = rows(
            QUERIES["customer_sample_extract"](spark, data_dir), "product_name"
        )
    assert shuffle_write["bytes"] < sum(len(name) for (name,) in sample)

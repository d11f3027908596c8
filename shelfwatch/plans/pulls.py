"""Group saved API pages into pulls, validate them and save the accepted pulls for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.joins import null_safe_join, semi_join
from shelfwatch.schemas import REPORT_COLUMNS, to_ddl
from shelfwatch.sources import api, json_lines
from shelfwatch.sources.documents import PUBLIC_FIELDS_PROJECTION
from shelfwatch.sources.json_lines import PULL_POSITION_COLUMNS
from shelfwatch.storage.scratch import stage

SAVED_PULLS_FOLDER = "api_pulls"


def load_pulls(
    pages: DataFrame, folder: str, min_records: int = 50, compressed: bool = False
) -> DataFrame:
    """Validate pulls, save the accepted ones under ``folder`` and return one summary row per pull.

    Pages are read in offset order up to the first unreadable or empty page. The outcome is
    ``failed`` if that page is unreadable, otherwise ``accepted`` or ``too_small`` depending on
    ``min_records``. If ``compressed`` is set, files are written as ``.json.gz``.
    """
    bodies = pages.select("pull_id", "page_skip", "page_id", "body")
    records = api.parse_page_records(bodies, PUBLIC_FIELDS_PROJECTION)
    parsed = stage(
        records.selectExpr("*", "record['recall_number'] AS recall_number"), "pages"
    )
    stop_pages = stage(
        parsed.filter("record_no IS NULL")
        .groupBy("pull_id")
        .agg(
            F.expr(
                "min(struct(struct(page_skip, page_id) AS page, is_readable)) AS stop"
            )
        ),
        "pull-stops",
    )
    truncated = null_safe_join(parsed, stop_pages, ["pull_id"], "left").filter(
        "stop IS NULL OR struct(page_skip, page_id) <= stop.page"
    )
    pull_stats = stage(
        truncated.groupBy("pull_id").agg(
            F.expr("count_if(record_no = 1) AS pages_read"),
            F.expr("count(record_no) AS records"),
            F.expr("count(DISTINCT recall_number) AS distinct_recalls"),
            F.expr(f"""CASE WHEN NOT bool_and(is_readable) THEN 'failed'
                         WHEN count(record_no) >= {min_records:d} THEN 'accepted'
                         ELSE 'too_small' END AS outcome"""),
        ),
        "pulls",
    )

    accepted = semi_join(
        truncated.filter("record_no IS NOT NULL"),
        pull_stats.filter("outcome = 'accepted'"),
        ["pull_id"],
    )
    json_lines.write(
        accepted.select(*PULL_POSITION_COLUMNS, "record"),
        folder,
        SAVED_PULLS_FOLDER,
        compressed,
    )
    saved_counts = (
        read_saved_pulls(pages.sparkSession, folder).groupBy("pull_id").count()
    )
    return pull_stats.join(saved_counts, "pull_id", "left").selectExpr(
        *pull_stats.columns, "coalesce(count, 0) AS saved_records"
    )


def read_saved_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved records as raw reports, with their pull ID and position within the pull."""
    columns = {**PULL_POSITION_COLUMNS, "record": f"struct<{to_ddl(REPORT_COLUMNS)}>"}
    return json_lines.read(spark, folder, SAVED_PULLS_FOLDER, columns).select(
        *PULL_POSITION_COLUMNS, "record.*"
    )

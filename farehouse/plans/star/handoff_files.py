"""Build the star schema from hand-off files written by other tools, each with its own column layout."""

from __future__ import annotations

from pyspark.sql import SparkSession

from farehouse.plans.star.store import Star, build_star
from farehouse.sources.exports import write_report
from farehouse.sources.handoff_csv import HeaderMismatch, read_handoff_by_header

REJECTED_FILES_REPORT = "refused_files.csv"


def load_handoff_files(spark: SparkSession, handoff_path: str, output_dir: str) -> Star:
    """Replace ``star/`` in ``output_dir`` with the files whose header fits, and ``refused_files.csv`` with the rest."""
    trips, rejected_files = read_handoff_by_header(spark, handoff_path)
    star = build_star(trips, f"{output_dir}/star", columnar=False)
    write_report(
        spark, output_dir, REJECTED_FILES_REPORT, HeaderMismatch._fields, rejected_files
    )
    return star

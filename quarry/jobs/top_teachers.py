"""Top teachers per subject: the packaged ranking job.

Reads a visit log (Parquet with visit_id, ts, url), drops re-sent copies, sets malformed
URLs aside in a quarantine folder and logs their number, counts visits per (subject, teacher), stores the counts
durably for reuse, and writes the top n teachers of every subject into one folder per
subject (``<output>/ranked/subject_folder=<s>``) plus the text lines ``(subject,(teacher,cnt))``.
Every output is replaced on rerun.

    python -m quarry.jobs.top_teachers --input <visit_log.parquet> --output <folder> [--n 3]
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.urls import parse_url_columns

log = logging.getLogger(__name__)


def run(spark: SparkSession, input_path: str, output_dir: str, n: int = 3) -> DataFrame:
    """Run the job; returns the ranked rows (subject, teacher, cnt, rank, value)."""
    from quarry.plans.visits import count_pairs, rank_teachers, top_teachers_lines
    from quarry.sinks.files import write_by_key, write_parquet, write_text_lines

    out = output_dir.rstrip("/")
    visit_log = spark.read.parquet(input_path)

    p = parse_url_columns(F.col("url"))
    malformed = (visit_log.select("visit_id", "ts", "url", p["reason"].alias("reason"))
                 .where(F.col("reason").isNotNull()))
    counted = Observation("malformed_urls")
    write_parquet(malformed.observe(counted, F.count(F.lit(1)).alias("urls")), f"{out}/quarantine")
    log.warning("%d malformed URLs set aside in %s/quarantine", counted.get["urls"], out)

    # Durable counts: written once, everything after reads the stored table.
    counts = write_parquet(count_pairs(visit_log), f"{out}/pair_counts")
    ranked = top_teachers_lines(rank_teachers(counts, n))
    ranked = write_parquet(ranked.select("subject", "teacher", "cnt", "rank", "value"),
                           f"{out}/ranked_all")
    write_by_key(ranked, "subject", f"{out}/ranked")
    write_text_lines(ranked, "value", f"{out}/lines")
    return ranked


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="visit log Parquet path")
    parser.add_argument("--output", required=True, help="output folder (replaced)")
    parser.add_argument("--n", type=int, default=3, help="teachers per subject")
    args = parser.parse_args(argv)
    from quarry.session import build_session

    spark = build_session()
    ranked = run(spark, args.input, args.output, args.n)
    print(f"wrote {ranked.count()} ranked rows to {args.output}")


if __name__ == "__main__":
    main()

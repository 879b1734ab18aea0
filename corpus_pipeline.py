"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the
labelled tables. All stages except the last preserve their input columns, regardless of how any extra
columns are named. Null text is treated as empty; null ids, languages and sources are treated as
ordinary values; and empty input produces empty output.

When run as a script, it persists each stage's output so that a rerun resumes where the last run stopped.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waxledger.llm import exact_dedup, packing, simhash, toxicity
from waxledger.llm.documents import read, auto_shuffle_partitions
from waxledger.llm.queries import train_toxicity_model, fit_training_mixture
from waxledger.llm.stages import publish_stages
from waxledger.llm.tokens import Vocabulary
from waxledger.session import build_session
from waxledger.sources import scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Duplicate rows are kept or dropped together."""
    return toxicity.without_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.remove_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each SimHash connected component."""
    return simhash.remove_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain and source weights. Upsampled copies keep their id."""
    return fit_training_mixture(spark, docs, sf_dir).resample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens from every row, including duplicate rows, into training sequences."""
    return packing.pack_documents(docs, Vocabulary.load(spark))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run any out-of-date stages and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of tables")
    parser.add_argument(
        "--output", required=True, help="folder that keeps the result of each stage"
    )
    parser.add_argument(
        "--redo",
        action="append",
        default=[],
        choices=dict(PIPELINE_STAGES),
        help="run again from this stage",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with auto_shuffle_partitions(spark, args.data):
        for stage, path, df, was_reused in publish_stages(
            spark, PIPELINE_STAGES, args.data, args.output, args.redo
        ):
            print(
                f"{stage:<12} {'reused' if was_reused else 'ran':<6} {df.count():>14,} rows  {path}",
                flush=True,
            )


if __name__ == "__main__":
    main()

"""Build a training mix from a raw corpus: filter toxicity, deduplicate, decontaminate, mask PII and mix sources.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Every stage preserves the document schema except the last, which returns the document segments of the mix.

Usage: ``spark-submit corpus_pipeline.py DATA OUT``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from stakewatch.llm.decontamination import drop_contaminated
from stakewatch.llm.jaccard import drop_near_duplicates
from stakewatch.llm.mixing import materialize_mix, plan_mix
from stakewatch.llm.queries import SOURCE_WEIGHTS
from stakewatch.llm.sanitise import sanitise
from stakewatch.llm.tables import CorpusTables, pack_row, stored
from stakewatch.llm.toxicity import fit_toxicity_model, is_held_out
from stakewatch.session import build_session


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Keep all if there are no toxic training examples."""
    labels = CorpusTables(spark, sf_dir).labels.filter(~is_held_out(col("doc_id")))
    return fit_toxicity_model(docs, labels).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each near-duplicate group (80% overlap of 5-word shingles) and all documents with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, CorpusTables(spark, sf_dir).benchmark)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them. Keep every row and update ``n_chars`` for masked text."""
    row = col("row")
    clean_text = col("clean_text")
    updates = {
        "text": clean_text,
        "n_chars": when(size("spans") > 0, length(clean_text)).otherwise(
            row["n_chars"]
        ),
    }
    masked = sanitise(pack_row(docs, text=col("text")))
    return masked.select(
        *(updates.get(name, row[name]).alias(name) for name in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign word blocks to shards by source weight. Each document yields zero or more segments."""
    return materialize_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = CorpusTables(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the mix as Parquet, partitioned by shard."""
    parser = ArgumentParser(description="Turn a raw corpus into a training mix.")
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    segments = run(build_session(), args.data).repartition("shard")
    segments.sortWithinPartitions("shard", "source", "block", "place").write.parquet(
        args.output, partitionBy="shard"
    )


if __name__ == "__main__":
    main()

"""Queries that run each operator on a full corpus table and summarise the result as counts and checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from stakewatch.llm.decontamination import mark_contamination
from stakewatch.llm.expressions import null_to_empty
from stakewatch.llm.identifiers import IDENTIFIER_KINDS
from stakewatch.llm.jaccard import SimilaritySettings, link_near_duplicates
from stakewatch.llm.mixing import plan_mix, cycle_weights
from stakewatch.llm.quality import (
    fit_quality_model,
    score_quality,
    filter_trusted_documents,
)
from stakewatch.llm.repeats import remove_duplicate_substrings
from stakewatch.llm.sanitise import sanitise
from stakewatch.llm.tables import CorpusTables
from stakewatch.llm.toxicity import fit_toxicity_model, is_held_out
from stakewatch.llm.warc import read_warc, write_warc
from stakewatch.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = cycle_weights(5, 2, 1)


def _array_size(column: Column | str) -> Column:
    return size(column).cast("long")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's identifier and identifying-term spans as kind:start:end, ordered by kind and start."""

    def filter_spans(*kinds: str) -> Column:
        return flatten(
            transform(
                lit(list(kinds)),
                lambda kind: F.filter("spans", lambda span: span["kind"] == kind),
            )
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return sanitise(
        CorpusTables(spark, data_dir).documents.select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(filter_spans(*IDENTIFIER_KINDS, "generalised", "removed")).alias(
            "spans"
        ),
        sha2("clean_text", 256).alias("clean_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory ``output_dir`` and read back the record metadata."""
    output_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(CorpusTables(spark, data_dir).pages, output_dir)
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result, using documents labelled high quality as the trusted set."""
    tables = CorpusTables(spark, data_dir)
    docs = tables.documents.select("doc_id", "text")
    return score_quality(
        docs, fit_quality_model(filter_trusted_documents(docs, tables.labels), docs)
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest training example, holding out 20% of the labels."""
    tables = CorpusTables(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = fit_toxicity_model(tables.documents, tables.labels.filter(~held_out))
    nearest = get("neighbours", 0)
    return model.score(tables.documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_example"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all duplicated 200-byte substrings, including first occurrences."""
    docs = CorpusTables(spark, data_dir).documents
    docs_with_size = docs.select(
        "doc_id",
        "text",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
    )
    return remove_duplicate_substrings(docs_with_size, keep_first=False).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    mix = plan_mix(CorpusTables(spark, data_dir).documents, SOURCE_WEIGHTS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connected components of documents linked by at least 85% Jaccard similarity on 4-word shingles."""
    linked = link_near_duplicates(
        CorpusTables(spark, data_dir).documents,
        SimilaritySettings(n_words=4, percent=85),
    )
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and summarise the matched items."""
    tables = CorpusTables(spark, data_dir)
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return mark_contamination(tables.documents, tables.benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )

"""Jobs that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.corpus import read_table, text_or_empty
from claimrisk.llm.decontamination import find_contamination
from claimrisk.llm.language import fit_language_model
from claimrisk.llm.line_chunks import remove_repeated_chunks
from claimrisk.llm.mixing import Mix, list_sources, mix_sources
from claimrisk.llm.near_duplicates import find_near_duplicate_groups
from claimrisk.llm.personal_data import fit_span_finder
from claimrisk.llm.samples import in_fold
from claimrisk.llm.sharding import assign_shards
from claimrisk.llm.span_rules import KINDS
from claimrisk.llm.token_files import write_token_files
from claimrisk.llm.tokenizing import resolve_vocabulary_path
from claimrisk.llm.toxicity import ToxicityLearner
from claimrisk.llm.url_filter import ALLOW, BLOCK, UrlFilter
from claimrisk.sources.sinks import resolve_output_folder

VOCABULARY = "word_bpe_49k.json"

# Weights assigned round-robin to the sources, sorted by name.
WEIGHT_CYCLE = (3, 1, 2)

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def shard_assignments(
    spark: SparkSession, tables_dir: str, num_shards: int = 16
) -> DataFrame:
    """Shuffle documents into shards of equal row count, with each document's size and checksum."""
    text_bytes = text_or_empty().cast("binary")
    return assign_shards(read_table(spark, tables_dir), num_shards).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, tables_dir)
    is_held_out = in_fold(3, 1)
    predictions_df = fit_language_model(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its rule matches."""
    docs = read_table(spark, tables_dir)
    rule_spans = F.filter("spans", lambda span: span.by_rule)

    def count_rule_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return (
        fit_span_finder(docs)
        .find(docs)
        .select(
            "doc_id",
            *(count_rule_spans(kind).alias(f"n_{kind}") for kind in KINDS),
            F.sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
            _format_spans(F.col("spans")).alias("spans"),
        )
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each document contains a ``benchmark`` item and, if so, which."""
    docs = read_table(spark, tables_dir).select("doc_id", "text")
    return find_contamination(docs, read_table(spark, tables_dir, "benchmark")).drop(
        "text"
    )


def texts_without_repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    return remove_repeated_chunks(
        read_table(spark, tables_dir).select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_table(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on three quarters of ``labels``."""
    docs = read_table(spark, tables_dir)
    is_held_out = in_fold(4, 2)
    model = ToxicityLearner().fit(
        docs, read_table(spark, tables_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def build_token_index(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write ``docs`` as token files; return their offsets, lengths and stored-id checksums."""
    output_dir = resolve_output_folder(docs.sparkSession, output, "tokens")
    tokens_df = write_token_files(docs, output_dir, resolve_vocabulary_path(VOCABULARY))
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokenized_documents(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids and return an index read back from the files."""
    return build_token_index(read_table(spark, tables_dir), output)


def build_standard_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5x the corpus size from ``WEIGHT_CYCLE``, with at most 2 epochs per source."""
    return mix_sources(
        docs, dict(zip(list_sources(docs), itertools.cycle(WEIGHT_CYCLE)))
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the sources by weight and count the words sampled from each document."""
    return build_standard_mix(read_table(spark, tables_dir)).usage()


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the URL's lexical features."""
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in URL_RULES)
    rules_df = spark.tvf.inline(F.array(*rule_structs)).toDF("host", "path", "verdict")
    pages_df = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return UrlFilter().judge(pages_df, rules_df).drop("url")

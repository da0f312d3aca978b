"""Corpus operators with production settings, exposed as `query(spark, data_dir)` over a directory of Parquet tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import urls
from pulselake.llm.capture_index import CaptureIndex
from pulselake.llm.decontamination import find_contamination
from pulselake.llm.extraction import extract_main_text, fit_labeller
from pulselake.llm.frames import null_to_empty
from pulselake.llm.line_dedup import drop_repeated_lines
from pulselake.llm.packing import tokenize_and_split, pack_pieces
from pulselake.llm.simhash import find_near_duplicate_groups
from pulselake.llm.tokens import broadcast_encoder
from pulselake.llm.toxicity import SeverityModel, fit_severity, score_severity
from pulselake.llm.url_rules import classify_urls, create_rules_df, mine_rules
from pulselake.llm.warc import read_records, write_archives
from pulselake.session import new_scratch_path, repartition_small_scan

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 1024, 2
# (verdict, host, path)
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# Toxic text is mild (grade 1) by default, strong (2) with at least three distinct abusive words, and severe (3) with six.
ESCALATION_THRESHOLDS = (3, 6)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index every page, then look up each URL and return the metadata of the records read back."""
    pages_df = read_table(spark, data_dir, "pages")
    scratch_dir = new_scratch_path(spark)
    captures_df = write_archives(pages_df, f"{scratch_dir}/archives", datetime.now(UTC))
    matched_df = CaptureIndex.build(captures_df, f"{scratch_dir}/index").find_urls(
        pages_df
    )
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    records_df = read_records(matched_df, f"{scratch_dir}/archives")
    return records_df.select(
        "page_id", payload_bytes, "payload_digest", "record_type", "refers_to", "url"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by `URL_RULES`, falling back to rules mined from labelled pages.

    The number in a page's path is its doc_id. A page is labelled bad if that document is toxic or low quality.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    page_docs_df = pages_df.withColumn(
        "doc_id", F.regexp_extract(urls.path("url"), r"/(\d+)", 1).try_cast("long")
    )
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS is_bad"
    )
    classified_df = classify_urls(
        pages_df,
        create_rules_df(spark, URL_RULES),
        mine_rules(page_docs_df.join(labels_df, "doc_id")),
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def train_severity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> SeverityModel:
    grades_df = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return fit_severity(docs_df, grades_df, escalate_at=ESCALATION_THRESHOLDS)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity, from 0 (clean) to 3."""
    docs_df = _read_documents(spark, data_dir)
    scored_df = score_severity(docs_df, train_severity_model(spark, docs_df, data_dir))
    return scored_df.select(
        "doc_id", "is_toxic", "toxic_probability", "expected_severity", "grade"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest doc_id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def build_token_pieces(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents, split them into pieces that fit in a sequence, and add a checksum of each piece's token ids."""
    pieces_df = tokenize_and_split(
        docs_df,
        broadcast_encoder(docs_df.sparkSession, TOKENIZER_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset assigned to each document piece, with a checksum in place of its token ids."""
    return pack_pieces(
        build_token_pieces(_read_documents(spark, data_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    ).pieces


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = read_table(spark, data_dir, "pages")
    return extract_main_text(
        repartition_small_scan(pages_df), fit_labeller(pages_df)
    ).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contaminated (document, benchmark item) pair, with the fraction of the item in the document."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of lines duplicated from earlier documents and the SHA-256 of its remaining text."""
    deduplicated_df = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))

"""Loading the archive's tables and the shared derived inputs of the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailspark.functions.dates import parse_mail_date
from mailspark.operators.mail import emails_from_listing, project_messages
from mailspark.sources.listing import current_versions


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def file_listing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A tree's listing, with its rows on all cores.

    A small archive may lie in one Parquet row group, which one task would
    read and parse.  Its rows are dealt out; larger ones stay where they are.
    """
    rows = table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


def training_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_listing(spark, data_dir, "mail_files")


def holdout_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_listing(spark, data_dir, "holdout_files")


def current_tree(spark: SparkSession, data_dir: str, name: str = "mail_files") -> DataFrame:
    return current_versions(file_listing(spark, data_dir, name))


def emails(spark: SparkSession, data_dir: str, name: str = "mail_files", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ingested emails of a listing: current versions, skip rules, parsed."""
    return emails_from_listing(file_listing(spark, data_dir, name), keep=keep)


def parsed_emails(spark: SparkSession, data_dir: str, name: str = "mail_files", keep: tuple[str, ...] = ()) -> DataFrame:
    """Ingested rows with ``parse_ok`` true."""
    return emails(spark, data_dir, name, keep).where(F.col("parse_ok"))


def documents(spark: SparkSession, data_dir: str, name: str = "mail_files") -> DataFrame:
    """``path, message_id, text`` of the modelled messages of a listing."""
    return project_messages(emails(spark, data_dir, name))


def dated_emails(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), name: str = "mail_files") -> DataFrame:
    """Parsed emails with ``sent_at`` and ``utc_offset_minutes`` from the Date header."""
    e = parsed_emails(spark, data_dir, name, keep)
    return e.withColumn("_d", parse_mail_date(F.col("date"))).select(
        "*", F.col("_d.sent_at").alias("sent_at"), F.col("_d.utc_offset_minutes").alias("utc_offset_minutes")
    ).drop("_d")

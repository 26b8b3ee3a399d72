"""Integrity audit jobs over a stored catalogue.

Each check job returns its violation rows; ``integrity_audit`` runs them all and
writes the single violation table to the audit folder (by default a fresh folder
under the session's checkpoint root), returning the table as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewatch.functions.workspace import job_folder
from rewatch.operators import audits
from rewatch.sources.catalogue import load_catalogue
from rewatch.sources.sinks import write_table


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return audits.check_not_null(load_catalogue(spark, path))


def check_lengths(spark: SparkSession, path: str) -> DataFrame:
    return audits.check_lengths(load_catalogue(spark, path))


def check_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return audits.check_primary_keys(load_catalogue(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return audits.check_unique(load_catalogue(spark, path))


def check_domains(spark: SparkSession, path: str) -> DataFrame:
    return audits.check_domains(load_catalogue(spark, path))


def check_date_order(spark: SparkSession, path: str) -> DataFrame:
    return audits.check_date_order(load_catalogue(spark, path))


def check_exclusive_refs(spark: SparkSession, path: str) -> DataFrame:
    return audits.check_exclusive_refs(load_catalogue(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return audits.check_foreign_keys(load_catalogue(spark, path))


def integrity_audit(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Run every check and write one violation table under ``out``."""
    out = out or job_folder(spark, "integrity_audit")
    return write_table(audits.integrity_audit(load_catalogue(spark, path)), out)

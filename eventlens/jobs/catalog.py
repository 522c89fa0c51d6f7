"""Entry points for the catalog analyses: each reads the tables it needs from
a folder of Parquet tables and returns the analysis as a lazy DataFrame.

The analyses themselves live in ``eventlens.plans.catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans import catalog
from eventlens.sources.tables import read_catalog_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_catalog_table(spark, tables_dir, name)


def publisher_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.publisher_locations(_t(spark, tables_dir, "publishers"))


def books_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.books_since(_t(spark, tables_dir, "books"))


def authors_year_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.authors_year_contains(_t(spark, tables_dir, "authors"))


def book_eras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.book_eras(_t(spark, tables_dir, "books"))


def eras_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.eras_by_book(_t(spark, tables_dir, "books"))


def films_with_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.films_with_books(_t(spark, tables_dir, "films"), _t(spark, tables_dir, "books"))


def authors_with_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.authors_with_books(
        _t(spark, tables_dir, "authors"), _t(spark, tables_dir, "books")
    )


def window_max_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.window_max_pages(_t(spark, tables_dir, "books"))


def window_first_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.window_first_publication(
        _t(spark, tables_dir, "authors"), _t(spark, tables_dir, "books")
    )


def books_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.books_by_publisher(_t(spark, tables_dir, "books"))


def max_publisher_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.max_publisher_per_year(_t(spark, tables_dir, "books"))


def latest_year_per_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.latest_year_per_publisher(_t(spark, tables_dir, "books"))


def films_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.films_per_author(
        _t(spark, tables_dir, "authors"),
        _t(spark, tables_dir, "books"),
        _t(spark, tables_dir, "films"),
    )


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.orphan_references(
        _t(spark, tables_dir, "authors"),
        _t(spark, tables_dir, "publishers"),
        _t(spark, tables_dir, "books"),
        _t(spark, tables_dir, "films"),
    )


def duplicate_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.duplicate_authors(_t(spark, tables_dir, "authors"))

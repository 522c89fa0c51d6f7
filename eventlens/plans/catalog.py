"""Analyses of the book and film catalog.

Inputs are the four typed tables of ``schemas.CATALOG``. A *year* is the
integer a year text denotes (``functions.year_of``); dirty texts such as
``1970s`` or ``unknown`` have no year.

Joins are plain equi-joins without hints: adaptive execution broadcasts a
side whose measured size is small and splits hot keys (a publisher holding a
tenth of the books, books with many films) on the large side. Per-row group
figures are computed as an aggregate joined back on the key, not as a
window, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import era_of, year_of
from eventlens.functions.columns import ERA_NEW_AFTER, ERA_OLD_BEFORE
from eventlens.functions.names import folded_text_udf
from eventlens.operators import tag_with_group_measure

BOOKS_SINCE_YEAR = 1981
AUTHOR_YEAR_TEXT = "1970"


def publisher_locations(publishers: DataFrame) -> DataFrame:
    """Each publisher's id and city, null cities kept."""
    return publishers.select("id", "city")


def books_since(books: DataFrame, year: int = BOOKS_SINCE_YEAR) -> DataFrame:
    """Books published in ``year`` or later; books without a year are left
    out."""
    return books.filter(year_of("publication_year") >= year)


def authors_year_contains(authors: DataFrame, text: str = AUTHOR_YEAR_TEXT) -> DataFrame:
    """Authors whose birth-year text contains ``text`` anywhere."""
    return authors.filter(F.col("birth_year").contains(text))


def with_era(books: DataFrame, old: int = ERA_OLD_BEFORE, new: int = ERA_NEW_AFTER) -> DataFrame:
    """Adds ``era``: Vecchio before ``old`` (1990), Nuovo after ``new``
    (2000), Recente in between inclusive, null without a year."""
    return books.withColumn("era", era_of(year_of("publication_year"), old, new))


def book_eras(books: DataFrame) -> DataFrame:
    """Each book's id and era."""
    return with_era(books).select("id", "era")


def eras_by_book(books: DataFrame) -> DataFrame:
    """Per distinct book id, the sorted list of its non-null era labels; a
    book without a year gets an empty list."""
    return (
        with_era(books)
        .groupBy("id")
        .agg(F.array_sort(F.collect_list("era")).alias("eras"))
    )


def films_with_books(films: DataFrame, books: DataFrame) -> DataFrame:
    """Each film paired with the book it adapts; null or dangling book ids
    give no row."""
    f = films.alias("f")
    b = books.alias("b")
    return f.join(b, F.col("f.book_id") == F.col("b.id"), "inner").select(
        F.col("f.id").alias("film_id"),
        F.col("f.title").alias("film_title"),
        F.col("f.director"),
        F.col("f.minutes"),
        F.col("f.release_year"),
        F.col("b.id").alias("book_id"),
        F.col("b.title").alias("book_title"),
        F.col("b.author_id"),
        F.col("b.pages"),
        F.col("b.publication_year"),
        F.col("b.publisher_id"),
    )


def authors_with_books(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Each author paired with each of their books; namesakes stay apart."""
    a = authors.alias("a")
    b = books.alias("b")
    return a.join(b, F.col("a.id") == F.col("b.author_id"), "inner").select(
        F.col("a.id").alias("author_id"),
        F.col("a.first_name"),
        F.col("a.last_name"),
        F.col("a.birth_year"),
        F.col("a.birthplace"),
        F.col("b.id").alias("book_id"),
        F.col("b.title"),
        F.col("b.pages"),
        F.col("b.publication_year"),
        F.col("b.publisher_id"),
    )


def window_max_pages(books: DataFrame, by: str = "publisher_id") -> DataFrame:
    """Each book with the largest non-null page count among books sharing
    its ``by`` value (null values form one group); by publisher unless told
    otherwise."""
    rows = books.select(*dict.fromkeys(["id", "publisher_id", "pages", by]))
    return tag_with_group_measure(rows, [by], F.max("pages"), "max_pages").select(
        "id", "publisher_id", "pages", "max_pages"
    )


def window_first_publication(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Each (author, book) pair with the author's earliest publication year
    over all their books; null when none has a year.

    The earliest year is aggregated over the pairs and joined back on the
    author id null-safely, which gives the join its own shuffle on both
    sides, so adaptive execution can split a very prolific author.
    """
    pairs = authors.select(F.col("id").alias("author_id")).join(
        books.select(F.col("id").alias("book_id"), "author_id", "publication_year"),
        "author_id",
    )
    return tag_with_group_measure(
        pairs, ["author_id"], F.min(year_of("publication_year")), "first_year"
    ).select("author_id", "book_id", "publication_year", "first_year")


def books_by_publisher(books: DataFrame) -> DataFrame:
    """Per distinct publisher id (null included), the list of its book
    records sorted by id.

    The list is the result, so each publisher's books meet in one row; the
    collection is built with partial aggregation across tasks.
    """
    record = F.struct("id", "title", "author_id", "pages", "publication_year")
    return books.groupBy("publisher_id").agg(
        F.array_sort(F.collect_list(record)).alias("books")
    )


def max_publisher_per_year(books: DataFrame) -> DataFrame:
    """Per distinct publication-year text (compared exactly, null included),
    the largest non-null publisher id."""
    return books.groupBy("publication_year").agg(
        F.max("publisher_id").alias("max_publisher_id")
    )


def latest_year_per_publisher(books: DataFrame) -> DataFrame:
    """Per distinct publisher id (null included), the latest publication
    year among its books; null when none has a year."""
    return books.groupBy("publisher_id").agg(
        F.max(year_of("publication_year")).alias("latest_year")
    )


def films_per_author(authors: DataFrame, books: DataFrame, films: DataFrame) -> DataFrame:
    """Per author with at least one adapted book: the distinct books adapted
    and the number of films of those books. Dangling or null references
    count nowhere."""
    adapted = films.select("book_id").join(
        books.select(F.col("id").alias("book_id"), "author_id"), "book_id"
    )
    known = adapted.join(
        authors.select(F.col("id").alias("author_id")), "author_id", "left_semi"
    )
    return known.groupBy("author_id").agg(
        F.count_distinct("book_id").alias("books_adapted"),
        F.count(F.lit(1)).alias("films"),
    )


def book_documents(
    authors: DataFrame, publishers: DataFrame, books: DataFrame, films: DataFrame
) -> DataFrame:
    """One nested document per book with its author, its publisher and its
    films by id. A missing author or publisher is null; a book without films
    has an empty list."""

    def record(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
        return table.select(F.col("id").alias(f"{name}_id"), F.struct(*columns).alias(name))

    film = F.struct("id", "title", "director", "minutes", "release_year")
    adapted = films.groupBy(F.col("book_id").alias("id")).agg(F.array_sort(F.collect_list(film)).alias("films"))
    return (
        books.join(record(authors, "author", ["id", "first_name", "last_name", "birth_year", "birthplace"]), "author_id", "left")
        .join(record(publishers, "publisher", ["id", "name", "city"]), "publisher_id", "left")
        .join(adapted, "id", "left")
        .select(
            "id", "title", "pages", "publication_year", "author", "publisher",
            F.coalesce("films", F.array().cast(adapted.schema["films"].dataType)).alias("films"),
        )
    )


def orphan_references(
    authors: DataFrame, publishers: DataFrame, books: DataFrame, films: DataFrame
) -> DataFrame:
    """Every non-null reference that points to no row: books.author_id,
    books.publisher_id and films.book_id. Each check is an anti join."""

    def orphans(df, table, column, target):
        refs = df.filter(F.col(column).isNotNull()).select(
            F.lit(table).alias("table_name"),
            F.col("id").alias("row_id"),
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_id"),
        )
        ids = target.select(F.col("id").alias("missing_id"))
        return refs.join(ids, "missing_id", "left_anti")

    return (
        orphans(books, "books", "author_id", authors)
        .unionByName(orphans(books, "books", "publisher_id", publishers))
        .unionByName(orphans(films, "films", "book_id", books))
        .select("table_name", "row_id", "column_name", "missing_id")
    )


def duplicate_authors(authors: DataFrame) -> DataFrame:
    """Authors who may have been entered twice: those whose name, apart from
    case, outer white space and Unicode form, is another author's or one
    character (added, dropped or replaced) from it. Per author the number of
    such others, the smallest id among them, and how many share the birth year
    (the first four digits in a row).

    Names one character apart are equal once a character is dropped from one or
    both, so only names that share such a shortened form are compared. Namesakes
    count as one name with many authors and are never paired."""
    year = F.nullif(F.regexp_extract("birth_year", "[0-9]{4}", 0), F.lit(""))
    full = F.concat_ws(" ", "first_name", "last_name")
    people = authors.where("last_name is not null").select("id", folded_text_udf()(full).alias("name"), year.alias("year"))
    names = people.groupBy("name").agg(F.count("*").alias("bearers"), F.min("id").alias("least"))
    shortened = lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))
    forms = F.array_distinct(F.concat(F.array("name"), F.transform(F.sequence(F.lit(1), F.length("name")), shortened)))
    keyed = names.select("name", F.explode(forms).alias("form"))
    pairs = keyed.join(keyed.select(F.col("name").alias("other"), "form"), "form").where("name <> other").select("name", "other").distinct()
    pairs = pairs.where(F.levenshtein("name", "other") == 1)
    near = pairs.join(names.withColumnRenamed("name", "other"), "other").groupBy("name").agg(F.sum("bearers").alias("near"), F.min("least").alias("near_least"))
    years = people.where("year is not null").groupBy("name", "year").agg(F.count("*").alias("same"))
    near_years = pairs.join(years.withColumnRenamed("name", "other"), "other").groupBy("name", "year").agg(F.sum("same").alias("near_same"))
    second = people.join(names, "name").where("id <> least").groupBy("name").agg(F.min("id").alias("second"))
    found = people.join(names, "name").join(near, "name", "left").join(second, "name", "left")
    found = found.join(years, ["name", "year"], "left").join(near_years, ["name", "year"], "left")
    own = F.when(F.col("id") == F.col("least"), F.col("second")).otherwise(F.col("least"))
    none = lambda name: F.coalesce(name, F.lit(0))
    return found.select(
        "id",
        (F.col("bearers") - 1 + none("near")).alias("alike"),
        F.least(own, "near_least").alias("first_alike"),
        (none(F.col("same") - 1) + none("near_same")).alias("same_year"),
    ).where("alike > 0")

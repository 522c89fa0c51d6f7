"""Catalog analyses on hand-built tables: namesake authors, a null year,
dangling references and a publisher group. All rows are made up."""

import pytest

from eventlens import schemas
from eventlens.plans import catalog


@pytest.fixture(scope="module")
def tables(spark):
    authors = spark.createDataFrame(
        [
            (1, "Ana", "Lis", "1970", "x"),
            (2, "Ana", "Lis", "1955", "y"),
            (3, "Noor", "Sa", "1971", None),
            (4, "Eli", "Tor", "c. 1970", "z"),
        ],
        schemas.AUTHORS,
    )
    publishers = spark.createDataFrame([(1, "P", "a"), (2, "Q", None)], schemas.PUBLISHERS)
    books = spark.createDataFrame(
        [
            (1, "b1", 1, 300, "1989", 1),
            (2, "b2", 1, 120, "1980", 1),
            (3, "b3", 1, 450, " 1990", 2),
            (4, "b4", 2, 450, "2000", 2),
            (5, "b5", 2, 200, "2001", 1),
            (6, "b6", 2, 90, "1981", 2),
            (7, "b7", 2, 80, "1990", 1),
            (8, "b8", 9, 500, None, 2),
            (9, "b9", None, None, "1970s", None),
        ],
        schemas.BOOKS,
    )
    films = spark.createDataFrame(
        [
            (1, "f1", "d", 90, 1, "2000"),
            (2, "f2", "d", 91, 1, "2001"),
            (3, "f3", " d", 92, 4, "2002"),
            (4, "f4", "d", 93, 99, "2003"),
            (5, "f5", "d", 94, None, "unknown"),
        ],
        schemas.FILMS,
    )
    return authors, publishers, books, films


def test_filters(tables):
    authors, _, books, _ = tables
    assert sorted(r.id for r in catalog.books_since(books).collect()) == [1, 3, 4, 5, 6, 7]
    assert sorted(r.id for r in catalog.authors_year_contains(authors).collect()) == [1, 4]


def test_eras(tables):
    _, _, books, _ = tables
    eras = {r.id: r.era for r in catalog.book_eras(books).collect()}
    assert eras == {1: "Vecchio", 2: "Vecchio", 3: "Recente", 4: "Recente", 5: "Nuovo",
                    6: "Vecchio", 7: "Recente", 8: None, 9: None}
    lists = {r.id: r.eras for r in catalog.eras_by_book(books).collect()}
    assert lists[8] == [] and lists[1] == ["Vecchio"]


def test_joins(tables):
    authors, _, books, films = tables
    assert sorted(r.film_id for r in catalog.films_with_books(films, books).collect()) == [1, 2, 3]
    assert catalog.authors_with_books(authors, books).count() == 7


def test_group_tags(tables):
    authors, _, books, _ = tables
    pages = {r.id: r.max_pages for r in catalog.window_max_pages(books).collect()}
    assert pages[1] == 300 and pages[3] == 500 and pages[9] is None
    first = {r.book_id: r.first_year for r in catalog.window_first_publication(authors, books).collect()}
    assert first[1] == 1980 and first[4] == 1981 and len(first) == 7


def test_groupings(tables):
    authors, _, books, films = tables
    by_year = {r.publication_year: r.max_publisher_id for r in catalog.max_publisher_per_year(books).collect()}
    assert by_year["1990"] == 1 and by_year[" 1990"] == 2 and by_year["1970s"] is None and by_year[None] == 2
    latest = {r.publisher_id: r.latest_year for r in catalog.latest_year_per_publisher(books).collect()}
    assert latest == {1: 2001, 2: 2000, None: None}
    grouped = {r.publisher_id: [b.id for b in r.books] for r in catalog.books_by_publisher(books).collect()}
    assert grouped == {1: [1, 2, 5, 7], 2: [3, 4, 6, 8], None: [9]}
    per_author = {r.author_id: (r.books_adapted, r.films) for r in catalog.films_per_author(authors, books, films).collect()}
    assert per_author == {1: (1, 2), 2: (1, 1)}


def test_orphans(tables):
    authors, publishers, books, films = tables
    got = sorted(tuple(r) for r in catalog.orphan_references(authors, publishers, books, films).collect())
    assert got == [("books", 8, "author_id", 9), ("films", 4, "book_id", 99)]


def test_parameters(tables):
    _, _, books, _ = tables
    literal = {r.id: r.max_pages for r in catalog.window_max_pages(books, by="id").collect()}
    assert literal[1] == 300 and literal[9] is None
    eras = {r.id: r.era for r in catalog.with_era(books, old=1985, new=1995).collect()}
    assert eras[2] == "Vecchio" and eras[1] == "Recente" and eras[4] == "Nuovo"

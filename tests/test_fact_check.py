"""Tests for fact table validation before loading a star schema."""

import pytest

from panelbook import schemas
from panelbook.operators import star
from panelbook.sources import star_store
from tests.builders import make_df

VALID_FACT_KEYS = [
    (1, 1, year) for year in (-64, -1, 0, 31, 32, 63, 64, 2020, 2084, 2**62, None, None)
]


def make_star(spark, fact_keys: list[tuple]) -> star.StarSchema:
    return star.StarSchema(
        make_df(spark, [{"id": 1, "iso2": "AA"}], schemas.STAR_COUNTRIES),
        make_df(spark, [{"id": 1, "code": "X"}], schemas.STAR_INDICATORS),
        make_df(spark, [(*key, 1.0) for key in fact_keys], schemas.STAR_FACTS),
    )


def test_valid_star_schema_loads_without_grouping_every_fact_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        star_store, "fact_violations", lambda _: pytest.fail("Grouped every key")
    )
    store = star_store.StarStore(spark, str(tmp_path))
    assert store.load(make_star(spark, VALID_FACT_KEYS)).isEmpty()
    assert store.read().facts.count() == len(VALID_FACT_KEYS)


@pytest.mark.parametrize(
    ("more", "broken"),
    [
        ([(None, 1, 2020)] * 2, False),
        ([(1, 1, 63)], True),
        ([(1, 1, -64)], True),
        ([(2, 1, None)], True),
        ([(None, 2, 2020)], True),
    ],
)
def test_has_fact_violations_agrees_with_full_validation(spark, more, broken):
    star_schema = make_star(spark, VALID_FACT_KEYS + more)
    assert star.has_fact_violations(star_schema) is broken
    assert star.fact_violations(star_schema).isEmpty() is not broken

"""End-to-end CLI tests, from landed API pages to dashboard tables."""

import pytest

from panelbook import cli, schemas
from panelbook.indicators import GDP
from panelbook.operators.star import join_dimension_codes
from panelbook.plans.edition import Edition
from panelbook.sources.pages import AbortedPullsError
from panelbook.sources.star_store import StarStore
from tests import worked_example
from tests.builders import figure, observation_feed_record, write_parquet
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def edition(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    cli.run(
        spark,
        [
            "refresh",
            worked_example.land(base_dir),
            str(base_dir / "edition"),
            "--strict",
        ],
    )
    return Edition(spark, str(base_dir / "edition"))


def test_dashboard_applies_filter_options(spark, edition, tmp_path):
    filters = [
        "--indicator",
        GDP,
        "--years",
        "2022",
        "--regions",
        "Europa & Zentralasien",
    ]
    cli.run(spark, ["dashboard", edition.processed_snapshot, str(tmp_path), *filters])
    display_df = spark.read.parquet(str(tmp_path / "display_table"))
    assert sorted(collect_rows(display_df, "nr", "land", "wert", "einheit")) == [
        (1, "Deutschland", 4200.0, "Milliarden US$"),
        (2, "Österreich", 540.0, "Milliarden US$"),
    ]


def test_dashboard_defaults_to_first_indicator_without_population(spark, tmp_path):
    lines = ["AA,a,a,North,High,X1,Zinc,2020,1", "AA,a,a,North,High,X2,Coal,2020,2"]
    (tmp_path / "panel.csv").write_text("\n".join(lines))
    cli.run(spark, ["dashboard", str(tmp_path / "panel.csv"), str(tmp_path / "views")])
    display_df = spark.read.parquet(str(tmp_path / "views" / "display_table"))
    assert collect_rows(display_df, "indikator", "wert") == [("Coal", 2.0)]


def test_alerts_upsert_and_backfill_run_on_published_edition(spark, edition, tmp_path):
    def read_gdp_per_capita():
        assert edition.pending_steps() == []
        report_df = spark.read.parquet(edition.path("reports/top_gdp_per_capita"))
        return report_df.filter("country_code = 'AT'").first().value

    revised_rows = [observation_feed_record(1, 0, "AT", GDP, "2022", "900e9")]
    feed_path = write_parquet(
        tmp_path / "feed.parquet", revised_rows, schemas.OBSERVATION_FEED
    )
    cli.run(
        spark,
        [
            "stream",
            "alerts",
            feed_path,
            str(tmp_path / "out"),
            "--edition",
            edition.root,
        ],
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out/alerts")), "stored_value"
    ) == [(540e9,)]

    cli.run(spark, ["upsert", feed_path, edition.root])
    assert read_gdp_per_capita() == 100_000

    fetched_rows = [
        figure(code, GDP, "2022", "90e9", row_no=n)
        for n, code in enumerate(["AT", "FR"])
    ]
    raw_path = write_parquet(tmp_path / "raw.parquet", fetched_rows, schemas.RAW_PANEL)
    cli.run(spark, ["backfill", GDP, raw_path, edition.root])
    assert read_gdp_per_capita() == 10_000
    assert ("FR", "Frankreich") in collect_rows(
        edition.star.read().countries, "iso2", "name"
    )


def test_star_upsert_merges_into_copy_of_star_schema(spark, edition, tmp_path):
    fetched_rows = [figure("AT", GDP, "2023", "7", row_no=1)]
    raw_path = write_parquet(tmp_path / "raw.parquet", fetched_rows, schemas.RAW_PANEL)
    target = StarStore(spark, str(tmp_path / "star"))
    cli.run(spark, ["star-upsert", raw_path, edition.star.path, target.path])
    before, after = (
        set(collect_rows(join_dimension_codes(s.read())))
        for s in (edition.star, target)
    )
    assert before < after
    assert [fact[2:] for fact in after - before] == [(2023, 7.0, "AT", GDP)]


def test_runs_query_by_name(spark, small_folder, tmp_path):
    output_path = str(tmp_path / "ranking")
    cli.run(spark, ["query", "latest_ranking", small_folder, "--output", output_path])
    assert spark.read.parquet(output_path).count() == 20


def test_strict_publish_writes_only_landings_when_sources_are_unreachable(
    spark, tmp_path
):
    options = ["--sources", "1", "2", "--indicators", GDP, "--pause", "0", "--strict"]
    with pytest.raises(AbortedPullsError, match="4 pulls"):
        cli.run(
            spark,
            ["publish", f"file://{tmp_path}/{{source_id}}", str(tmp_path), *options],
        )
    assert [path.name for path in tmp_path.iterdir()] == ["landings"]

"""Tests for shuffle behaviour when decoding landed pages."""

from panelbook import schemas
from panelbook.scratch import stage
from panelbook.sources.pages import LandedPages
from tests.builders import body, make_df, assign_response_ids, response, settings
from tests.compare import get_physical_plan


def test_bodies_are_decoded_without_shuffle_when_ids_fit_broadcast_threshold(spark):
    pages = [
        response(i, 1, body([{"date": i * n**3} for n in range(500)]))
        for i in range(50)
    ]
    responses_df = stage(
        make_df(spark, assign_response_ids(pages), schemas.RESPONSES), "responses"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        records_df = LandedPages(responses_df).ordered_records(
            schemas.OBSERVATION_RECORD
        )
        assert "hashpartitioning" not in get_physical_plan(records_df)
        assert records_df.count() == 25_000

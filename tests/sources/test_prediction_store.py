from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.sources.stores import PredictionStore
from tests.support.comparison import assert_rows_equal
from tests.support.tables import RANKED_SCHEMA, T0, create_df, format_epoch

PREDICTIONS = st.tuples(
    st.sampled_from("abcAB"),
    st.sampled_from([format_epoch(T0), format_epoch(T0 - 1), "soon", None]),
    st.sampled_from([1.0, 2.0, 3.0, None]),
    st.sampled_from(["old", "new", None]),
)


def upsert_sequentially(stored_rows, incoming):
    rows = [[*row, None] for row in stored_rows]
    for region, timestamp, temperature, *remaining_values in incoming:
        if timestamp is None:
            continue
        matches = [row for row in rows if row[1:3] == [region, timestamp]]
        for row in matches:
            row[3] = temperature
        if not matches:
            rows.append([None, region, timestamp, temperature, *remaining_values])
    return rows


@settings(max_examples=4)
@given(
    st.lists(PREDICTIONS, min_size=8), st.lists(PREDICTIONS, min_size=40), st.randoms()
)
def test_overlapping_batches_in_any_order_match_sequential_upserts(
    spark, tmp_path_factory, existing, incoming, random
):
    stored_rows = [(row_id, *row) for row_id, row in enumerate(existing)]
    store = PredictionStore(spark, str(tmp_path_factory.mktemp("predictions")))
    store.import_predictions(create_df(spark, "stored_predictions", stored_rows))
    incoming = [(*row, f'{{"place":{index}}}') for index, row in enumerate(incoming)]
    ranked_rows = [(*row, [rank]) for rank, row in enumerate(incoming)]
    random.shuffle(ranked_rows)
    for batch in (ranked_rows[15:], ranked_rows[:25]):
        store.upsert_predictions(create_df(spark, RANKED_SCHEMA, batch))
    assert_rows_equal(
        store.read().select(*store.COLUMNS, "other_fields"),
        upsert_sequentially(stored_rows, incoming),
    )

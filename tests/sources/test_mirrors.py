from gustline.sources.mirrors import Mirror
from gustline.sources.stores import PredictionStore
from tests.support.comparison import assert_rows_equal
from tests.support.tables import RANKED_SCHEMA, T0, create_df, format_epoch


def test_late_prediction_resends_current_value_with_same_id(spark, tmp_path):
    mirror = Mirror("json", {"path": f"{tmp_path}/copy"})
    store = PredictionStore(spark, f"{tmp_path}/store", mirror)
    newer_predictions = [
        (region, format_epoch(T0), 2.0, "m", None, [2]) for region in ("a", "b")
    ]
    for predictions in (
        newer_predictions,
        [("a", format_epoch(T0), 1.0, "m", None, [1])],
    ):
        store.upsert_predictions(create_df(spark, RANKED_SCHEMA, predictions))
    mirrored_counts_df = (
        spark.read.json(f"{tmp_path}/copy")
        .groupBy("_id", "region", "temperature")
        .count()
    )
    assert_rows_equal(mirrored_counts_df.drop("_id"), [("a", 2.0, 2), ("b", 2.0, 1)])


def test_repr_omits_option_values():
    # The password is a dummy value.
    assert "made-up" not in repr(Mirror("jdbc", {"password": "made-up"}))

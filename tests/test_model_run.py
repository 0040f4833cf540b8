import json

import pytest
from pricecast.plans import models as queries
from pricecast.plans.shared import build_feature_frame
from pricecast.providers import A, B
from tests.builders import make_df, generate_market_quotes, make_quote, to_pandas

FAMILIES = ["forest", "boosted", "ridge", "lasso", "elastic_net", "arima"]


@pytest.fixture(scope="module")
def quotes(spark):
    return make_df(
        spark,
        [
            *generate_market_quotes(),
            make_quote(600, 20.0, "fir"),
            make_quote(3, None),
            {},
        ],
        A.quote_schema,
    )


def test_midweek_run_holds_out_last_complete_week(spark, tiny_dir):
    frame = build_feature_frame(spark, tiny_dir, B)
    metrics = to_pandas(queries.midweek_model_run_b(spark, tiny_dir))
    assert set(metrics["n_train"]) == {frame.only(frame.weeks[:-2]).n_rows}
    assert set(metrics["n_holdout"]) == {frame.only(frame.weeks[-2:-1]).n_rows}
    assert (metrics["mse"] < metrics["baseline_mse"]).all()

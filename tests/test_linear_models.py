"""Compare the linear models with dense reference solutions using one-hot encoded features."""

import numpy as np
import pandas as pd
import pytest
from pricecast.operators.splits import holdout, sliding_folds
from pricecast.plans import models as queries
from pricecast.plans.shared import build_feature_frame
from pricecast.providers import A, B
from tests.builders import generate_market_quotes, make_quote, to_pandas, write_tables

KEY = ("city", "product", "hour_start")


class DenseDataset:
    """Dense design matrix representation of a feature frame."""

    def __init__(self, frame):
        self.numeric = list(frame.encoding.numeric)
        self.rows = to_pandas(frame.encoding.encode(frame.rows), *KEY)
        self.names = self.numeric + sorted(
            set(self.rows["indicators"].explode().dropna())
        )

    def matrix(self, pdf):
        indicators = pd.DataFrame(
            [dict.fromkeys(names, 1.0) for names in pdf["indicators"]], pdf.index
        )
        return (
            pdf[self.numeric]
            .join(indicators)
            .reindex(columns=self.names)
            .fillna(0)
            .to_numpy(float)
        )

    def of(self, weeks):
        pdf = self.rows[self.rows["week_start"].isin(weeks)]
        return self.matrix(pdf), pdf["price"].to_numpy()

    def weights_of(self, model):
        weights = {
            level if variable == "numeric" else f"{variable}_{level}": weight
            for variable, level, weight in model.weights.collect()
        }
        return (
            np.array([weights.get(name, 0.0) for name in self.names]),
            weights["intercept_"],
        )


def fit_reference_ridge(x, y, alpha):
    x_augmented = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(x_augmented, np.r_[y - y.mean(), np.zeros(x.shape[1])])[0]
    return lambda x_new: y.mean() + (x_new - x.mean(axis=0)) @ weights


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    """Write quotes with a rare uppercase reference product, making product indicators collinear in most weeks."""
    new_quotes = [
        make_quote(700, 20.0),
        make_quote(701, 21.0, "fir"),
        make_quote(702, 22.0, "ash", "orvoNEW"),
        make_quote(703, None),
    ]
    quotes = [
        *generate_market_quotes(),
        make_quote(180, 19.0, product="ORVOGO"),
        make_quote(181, None),
        {},
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"), quotes_a=quotes, quotes_a_new=new_quotes
    )


def test_ridge_forecast_is_fitted_on_last_complete_week(spark, tiny_dir):
    frame = build_feature_frame(spark, tiny_dir, B)
    x, y = DenseDataset(frame).of(frame.weeks[-2:-1])
    forecast = to_pandas(queries.ridge_next_week_forecast(spark, tiny_dir), *KEY)
    np.testing.assert_allclose(forecast["last_week_price"], y)
    np.testing.assert_allclose(
        forecast["y_forecast"], fit_reference_ridge(x, y, 10)(x), rtol=1e-7
    )

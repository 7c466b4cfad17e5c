"""Test that the models outperform their baselines on held-out vehicles."""

import numpy as np
import pandas as pd
import pytest

from lotwatch.queries import inputs_sql, predictions
from tests.compare import assert_rows, connect_duckdb

PEER_COLUMNS = ["year", "model", "trim"]


@pytest.fixture(scope="module")
def data_dir(large_dir):
    return large_dir


@pytest.fixture
def scored(result):
    return pd.DataFrame(result.rows, columns=result.columns)


def error_ratio_to_peer_mean(scored, data_dir, target, train_mask, test_mask):
    sql = f"SELECT vin, year, model, trim FROM ({inputs_sql.CLASSIFIED})"
    labels = connect_duckdb(data_dir).execute(sql)
    df = scored.merge(
        pd.DataFrame(labels.fetchall(), columns=["vin", *PEER_COLUMNS]), how="left"
    )
    peer_means = df[train_mask].groupby(PEER_COLUMNS)[target].mean().rename("baseline")
    test_df = (
        df[test_mask]
        .join(peer_means, on=PEER_COLUMNS)
        .fillna({"baseline": df[train_mask][target].mean()})
    )
    assert len(test_df) >= 300
    model_mae = (test_df[f"predicted_{target}"] - test_df[target]).abs().mean()
    return model_mae / (test_df.baseline - test_df[target]).abs().mean()


@pytest.mark.parametrize("query", [predictions.fair_price_model])
def test_fair_price_model_beats_baseline(scored, data_dir):
    assert np.isfinite(scored.predicted_price).all()
    train_mask = ~scored.held_out
    test_mask = scored.held_out
    assert (
        error_ratio_to_peer_mean(scored, data_dir, "price", train_mask, test_mask) < 0.7
    )


@pytest.mark.parametrize("query", [predictions.msrp_model])
def test_msrp_model_beats_baseline(scored, data_dir):
    assert scored.predicted_msrp.between(1, 1e6).all()
    train_mask = scored.role == "train"
    test_mask = scored.role == "held_out"
    assert (
        error_ratio_to_peer_mean(scored, data_dir, "msrp", train_mask, test_mask) < 0.7
    )


@pytest.mark.parametrize("query", [predictions.sale_likelihood])
def test_sale_likelihood_auc_exceeds_threshold(scored):
    assert scored.probability.between(0, 1).all()
    test_df = scored[scored.held_out]
    n_pos = test_df.withdrawn.sum()
    n_neg = (~test_df.withdrawn).sum()
    u_statistic = (
        test_df.probability.rank()[test_df.withdrawn].sum() - n_pos * (n_pos + 1) / 2
    )
    assert u_statistic / (n_pos * n_neg) > 0.65


@pytest.mark.parametrize("query", [predictions.title_model_suggestions])
def test_classifies_titles_with_rule_text_masked(scored):
    assert scored.confidence.between(0, 1).all()
    test_df = scored[scored.role == "held_out"]
    assert (test_df.suggested_model == test_df.rule_model).mean() > 0.9


@pytest.mark.parametrize("query", [predictions.dealer_segments])
def test_dealer_segments_form_compact_clusters(result, scored, data_dir):
    profiles = connect_duckdb(data_dir).execute(
        f"""SELECT dealer, median(price::DOUBLE) AS a, median(discount_rate) AS b,
            median(calculated_days_on_market::DOUBLE) AS c
        FROM ({inputs_sql.CLEANED}) WHERE dealer IS NOT NULL
        GROUP BY dealer HAVING count(*) >= 5 AND a + b + c IS NOT NULL"""
    )
    assert_rows([row[:4] for row in result.rows], profiles.fetchall())

    assert set(scored.segment) == set(range(5))
    points = scored.iloc[:, 1:4].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[scored.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == scored.segment).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(points)), scored.segment].sum()
        <= 0.6 * (points**2).sum()
    )

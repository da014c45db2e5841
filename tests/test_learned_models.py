"""Tests for the trained models: holdout accuracy, data leakage and synthetic cases with known results."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit

from billfold.defaults import FORECAST_FROM, TRAINING_CUTOFF
from billfold.domain import CLEAN_KEY, SERIES_KEY, SERVICE_KEY
from billfold.functions.money import decimals_to_doubles
from billfold.models import (
    forecast,
    outliers,
    profiles,
    queries,
    root_causes,
    settlement,
    teams,
)
from billfold.sources.tables import (
    AWS_LINE_ITEMS,
    CLEAN_SPENDINGS,
    CONFORM_SPENDINGS,
    GCP_LINE_ITEMS,
)
from tests.building import (
    at,
    cost,
    make_costs_df,
    make_df,
    may_date,
    collect_dicts,
    values,
)
from tests.comparing import assert_same_rows, run_sql


def make_cost_record(
    day, amount, service="Compute", project="p1", team=None, account="acme"
):
    return {
        "source_system": account,
        "usage_start_time": at(day),
        "cost": Decimal(amount),
        "service": {"description": service},
        "sku": {"id": f"{service} hours"},
        "project": {"id": project},
        "labels": [{"key": "team", "value": team}],
    }


class TestForecast:
    def test_outperforms_baseline_and_intervals_cover_most_holdout_days(
        self, spark, large_sample_dir, tmp_path
    ):
        clean_df = CLEAN_SPENDINGS.read(spark, large_sample_dir)
        actuals_sql = """
            SELECT source_system, resource_group, start_date AS forecast_day, sum(amount)::DOUBLE AS actual
            FROM clean_spendings WHERE amount IS NOT NULL GROUP BY ALL
        """
        forecast_pdf = forecast.publish_forecast(
            clean_df, FORECAST_FROM, str(tmp_path)
        ).toPandas()
        holdout_pdf = forecast_pdf.merge(
            run_sql(actuals_sql, large_sample_dir).to_pandas(),
            on=[*SERVICE_KEY, "forecast_day"],
        )
        total_abs_error = (holdout_pdf.forecast - holdout_pdf.actual).abs().sum()
        assert (
            len(holdout_pdf) >= 1000
            and total_abs_error
            < 0.8 * (holdout_pdf.baseline - holdout_pdf.actual).abs().sum()
        )
        assert (
            0.72
            < holdout_pdf.actual.between(holdout_pdf.low, holdout_pdf.high).mean()
            < 0.88
        )
        report_pdf = spark.read.parquet(f"{tmp_path}/errors").toPandas()
        assert len(
            report_pdf
        ) == 14 and report_pdf.forecast_error.sum() == pytest.approx(total_abs_error)

    def test_weekday_without_recent_data_keeps_seasonal_factor(self, spark):
        days = [day for day in range(1, 200) if may_date(day).weekday() < 6 or day < 60]
        history_df = make_costs_df(
            spark, (cost(day, 10 if may_date(day).weekday() < 6 else 2) for day in days)
        )
        predictions = values(
            forecast.forecast_spend(history_df, may_date(199)),
            "forecast_day",
            "forecast",
        )
        assert [
            amount for day, amount in predictions if day.weekday() == 6
        ] == pytest.approx([2, 2])

    def test_tracks_weekly_seasonality_and_level_shift_but_ignores_spike(self, spark):
        def get_daily_spend(day):
            return (100 if day < 36 else 300) // (
                5 if may_date(day).weekday() > 4 else 1
            )

        history_df = make_costs_df(
            spark,
            (
                cost(day, 9000 if day == 51 else get_daily_spend(day))
                for day in range(1, 57)
            ),
        )
        predictions = values(
            forecast.forecast_spend(history_df, may_date(56)),
            "forecast_day",
            "forecast",
        )
        assert predictions == [
            (may_date(day), pytest.approx(get_daily_spend(day)))
            for day in range(57, 71)
        ]

    def test_stays_within_finite_bounds_and_ignores_future_data(
        self, spark, awkward_dir
    ):
        clean_df = CLEAN_SPENDINGS.read(spark, awkward_dir)
        history_df = clean_df.where(col("start_date") <= FORECAST_FROM).repartition(5)
        forecast_df = queries.spend_forecast(spark, awkward_dir)
        assert_same_rows(
            forecast_df, forecast.forecast_spend(history_df, FORECAST_FROM)
        )
        forecast_pdf = forecast_df.toPandas()
        assert (
            np.isfinite(forecast_pdf[["low", "high"]]).all(axis=None)
            and forecast_pdf.forecast.between(forecast_pdf.low, forecast_pdf.high).all()
        )
        recent_means_sql = """
            SELECT source_system, resource_group, sum(amount) / count(DISTINCT start_date) AS baseline,
                   14::BIGINT AS count
            FROM clean_spendings WHERE amount IS NOT NULL AND start_date BETWEEN '2024-02-08' AND '2024-03-06'
            GROUP BY 1, 2 HAVING count(DISTINCT start_date) >= 14
        """
        baselines_df = forecast_df.groupBy(
            "source_system", "resource_group", "baseline"
        ).count()
        assert_same_rows(baselines_df, run_sql(recent_means_sql, awkward_dir))


class TestSettlement:
    def test_outperforms_first_amount_baseline(self, spark, large_sample_dir, tmp_path):
        conform_df = CONFORM_SPENDINGS.read(spark, large_sample_dir)
        settled_sql = """
            SELECT start_date, resource_group, source_system, coalesce(region, 'region') AS region,
                   first(amount ORDER BY updated_at DESC, end_date, tags, amount)::DOUBLE AS settled
            FROM conform_spendings WHERE amount IS NOT NULL GROUP BY ALL HAVING count(DISTINCT updated_at) >= 3
        """
        predictions_pdf = decimals_to_doubles(
            settlement.publish_settlement(conform_df, TRAINING_CUTOFF, str(tmp_path))
        ).toPandas()
        holdout_pdf = predictions_pdf.merge(
            run_sql(settled_sql, large_sample_dir).to_pandas(), on=list(CLEAN_KEY)
        )
        errors = (
            holdout_pdf[["predicted_amount", "first_amount"]]
            .sub(holdout_pdf.settled, axis=0)
            .abs()
            .sum()
        )
        assert (
            len(holdout_pdf) >= 200
            and errors.predicted_amount < 0.4 * errors.first_amount
        )
        assert spark.read.parquet(f"{tmp_path}/errors").first()["keys"] >= len(
            holdout_pdf
        )

    def test_learns_large_ages_and_factors_and_uses_nearest_age_when_data_is_sparse(
        self, spark, tmp_path
    ):
        def make_versions(day, age, final_amount):
            first_version = cost(day, 1, region=str(age), updated_at=at(day + age))
            return [
                first_version,
                first_version
                | {"amount": Decimal(final_amount), "updated_at": at(day + age + 1)},
            ]

        rows = [
            row
            for day in range(1, 4)
            for row in make_versions(day, 10, 500) + make_versions(day, 30, 2)
        ]
        rows += [row for age in (10, 12, 90) for row in make_versions(60, age, 0)]
        predictions_df = settlement.publish_settlement(
            make_costs_df(spark, rows), at(50), str(tmp_path)
        )
        assert dict(
            values(predictions_df, "region", "predicted_amount")
        ) == pytest.approx({"10": 500, "12": 500, "90": 2})

    def test_learns_per_account_and_uses_only_first_version_of_new_keys(
        self, spark, tmp_path
    ):
        def make_versions(account, day, first_amount, final_amount):
            final_version = cost(
                day, final_amount, source_system=account, updated_at=at(day + 3)
            )
            return [cost(day, first_amount, source_system=account), final_version]

        rows = [
            row
            for day in range(1, 6)
            for row in make_versions("slow", day, 10, 20)
            + make_versions("fast", day, 10, 11)
        ]
        rows += make_versions("slow", 6, 0, 5) + [
            cost(21, None),
            cost(21, 1, start_date=None),
        ]
        rows += [
            row
            for account in ("slow", "fast", "new")
            for row in make_versions(account, 21, 100, 12345)
        ]
        predictions_df = settlement.publish_settlement(
            make_costs_df(spark, rows), at(20), str(tmp_path)
        )
        expected = [
            ("fast", pytest.approx(110)),
            ("new", pytest.approx(155)),
            ("slow", pytest.approx(200)),
        ]
        assert values(predictions_df, "source_system", "predicted_amount") == expected


class TestProfiles:
    @pytest.mark.parametrize("copies", [1, 8])
    def test_clusters_converge_and_outperform_weekend_share_quartiles(
        self, spark, large_sample_dir, tmp_path, copies
    ):
        noise = expr("pmod(hash(id, copy), copy + 1) * 0.01")
        clean_df = CLEAN_SPENDINGS.read(spark, large_sample_dir).withColumn(
            "copy", explode(lit([*range(copies)]))
        )
        clean_df = clean_df.withColumns(
            {"region": concat("region", "copy"), "amount": col("amount") + noise}
        )
        daily_spend_df = clean_df.where("amount > 0").selectExpr(
            *SERIES_KEY, "weekday(start_date) day", "double(amount)"
        )
        by_weekday = daily_spend_df.toPandas().groupby([*SERIES_KEY, "day"]).amount
        weekday_means = by_weekday.mean()[by_weekday.count() >= 2].unstack().dropna()
        clusters_pdf = profiles.cluster_profiles(clean_df, str(tmp_path)).toPandas()
        assert len(clusters_pdf) == len(weekday_means)
        clusters_pdf = clusters_pdf.set_index(list(SERIES_KEY)).loc[weekday_means.index]

        features = weekday_means.div(weekday_means.sum(axis=1), axis=0).to_numpy()
        centroids = np.array(
            [
                features[clusters_pdf.cluster_id == cluster_id].mean(axis=0)
                for cluster_id in range(4)
            ]
        )
        distances = np.linalg.norm(features[:, None] - centroids, axis=2)
        assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).all()
        assert np.allclose(
            clusters_pdf.distance, distances.min(axis=1), rtol=0, atol=1e-12
        )
        assert np.allclose(
            clusters_pdf.weekend_share, features[:, 5:].sum(axis=1), rtol=0, atol=1e-12
        )
        quartiles = np.array_split(features[np.argsort(clusters_pdf.weekend_share)], 4)
        assert (clusters_pdf.distance**2).sum() <= sum(
            quartile.var(axis=0).sum() * len(quartile) for quartile in quartiles
        )
        cluster_sizes = values(spark.read.parquet(str(tmp_path)), "cluster_id", "size")
        assert cluster_sizes == sorted(clusters_pdf.cluster_id.value_counts().items())

    def test_uses_all_clusters_when_most_series_have_identical_profiles(
        self, spark, tmp_path
    ):
        flat_rows = [
            cost(day, 1, region=f"flat {series}")
            for day in range(14)
            for series in range(200)
        ]
        peaked_rows = [
            cost(day, 1 + (day % 7 == peak), region=f"peak {peak}")
            for day in range(14)
            for peak in range(3)
        ]
        clusters_df = profiles.cluster_profiles(
            make_costs_df(spark, flat_rows + peaked_rows), str(tmp_path)
        )
        assert values(clusters_df.groupBy("cluster_id").count(), "count") == [
            (1,),
            (1,),
            (1,),
            (200,),
        ]

    def test_equal_profiles_share_a_cluster(self, spark, tmp_path):
        rows = [
            cost(day, amount, region=str(amount))
            for day in range(14)
            for amount in (0.1, 3, 7, None, -1)
        ]
        clusters_df = profiles.cluster_profiles(
            make_costs_df(spark, rows), str(tmp_path)
        )
        assert (
            values(clusters_df, "cluster_id", "distance") == [(0, pytest.approx(0))] * 3
        )


class TestTeams:
    def test_outperforms_majority_class_baseline_on_holdout(
        self, spark, large_sample_dir, tmp_path
    ):
        items_df = GCP_LINE_ITEMS.read(spark, large_sample_dir)
        team_labels_sql = """
            SELECT source_system, project.id AS project_id, service.description AS service, sku.id AS sku_id,
                   [entry.value FOR entry IN labels IF entry.key = 'team' AND entry.value <> ''][1] AS team
            FROM gcp_line_items WHERE usage_start_time >= '2024-03-01' AND team IS NOT NULL
        """
        predictions_pdf = teams.publish_teams(
            items_df, TRAINING_CUTOFF, str(tmp_path)
        ).toPandas()
        holdout_pdf = (
            run_sql(team_labels_sql, large_sample_dir)
            .to_pandas()
            .merge(predictions_pdf, "left", list(teams.CHARGE_KEY))
        )
        accuracy = (holdout_pdf.predicted_team == holdout_pdf.team).mean()
        assert (
            len(holdout_pdf) >= 1000
            and accuracy > holdout_pdf.team.value_counts(normalize=True).max() + 0.3
        )
        assert spark.read.parquet(
            f"{tmp_path}/accuracy"
        ).first().accuracy == pytest.approx(accuracy, abs=0.01)

    def test_falls_back_to_coarser_keys_and_ignores_holdout_labels(
        self, spark, tmp_path
    ):
        rows = [
            make_cost_record(1, 1, team="data"),
            *[make_cost_record(1, 1, project="p2", team="web")] * 2,
        ]
        rows += [make_cost_record(1, 1, "Mail", "p3", "ops", "other")] * 4
        rows += [
            make_cost_record(9, 1, team="leak"),
            make_cost_record(9, 1, team=""),
            make_cost_record(9, 1, project="new"),
        ]
        rows += [make_cost_record(9, 1, None, None, account="new")]
        predictions_df = teams.publish_teams(
            make_df(spark, GCP_LINE_ITEMS.schema, rows), at(5), str(tmp_path)
        )
        assert values(
            predictions_df,
            "project_id",
            "line_count",
            "unlabelled_lines",
            "predicted_team",
        ) == [
            ("new", 1, 1, "web"),
            ("p1", 2, 1, "data"),
            (None, 1, 1, "ops"),
        ]

    def test_predicts_null_without_training_rows(self, spark, tmp_path):
        items_df = make_df(
            spark, GCP_LINE_ITEMS.schema, [make_cost_record(9, 1, team="data")]
        )
        predictions_df = teams.publish_teams(items_df, at(5), str(tmp_path))
        assert values(predictions_df, "predicted_team", "confidence") == [(None, None)]


class TestOutliers:
    def test_flags_only_injected_anomalies(self, spark, tmp_path):
        def make_item(item_id, quantity, unit_price):
            return {
                "line_item_id": item_id,
                "source_system": "acme",
                "usage_start": at(1, item_id),
                "usage_quantity": quantity,
                "blended_cost": round(Decimal(quantity * unit_price), 6),
            }

        rows = [
            make_item(item_id, 1 + item_id % 40, 0.5 + item_id % 7 / 100)
            for item_id in range(300)
        ]
        rows += [
            make_item(1000, 2, 12.5),
            make_item(1001, 30, 0.02),
            make_item(1002, 1e7, 0.53),
            make_item(1000, 2, 12.5),
        ]
        rows += [
            make_item(1003, 30, 0),
            make_item(1004, 0, 0) | {"blended_cost": Decimal(20)},
        ]
        rows += [
            make_item(item_id, 5, item_id % 2) | {"service": "Free tier"}
            for item_id in range(2000, 2100)
        ]
        scores_df = outliers.publish_scores(
            make_df(spark, AWS_LINE_ITEMS.schema, rows), str(tmp_path)
        )
        flagged_rows = values(
            scores_df.where("is_suspect"),
            "line_item_id",
            "most_unusual",
            "expected_cost",
        )
        assert [item_id for item_id, *_ in flagged_rows] == [
            1000,
            1001,
            1002,
            1003,
            1004,
        ]
        assert [reason for _, reason, _ in flagged_rows[3:]] == [
            "no_charge",
            "no_usage",
        ]
        assert flagged_rows[0][1:] == ("unit_price", pytest.approx(1.06, rel=0.01))

    def test_every_item_gets_one_finite_score(self, spark, awkward_dir):
        scores_pdf = queries.line_item_outlier_scores(spark, awkward_dir).toPandas()
        item_ids_df = (
            AWS_LINE_ITEMS.read(spark, awkward_dir).select("line_item_id").distinct()
        )
        assert sorted(scores_pdf.line_item_id) == [
            item_id for (item_id,) in values(item_ids_df, "*")
        ]
        assert np.isfinite(scores_pdf.score).all() and (scores_pdf.score >= 0).all()


class TestRootCauses:
    def explain(self, spark, *spike_rows):
        baseline_rows = [
            make_cost_record(day, 10 + day % 2, service, project)
            for day in range(1, 31)
            for service in ("Compute", "Disk", "Mail")
            for project in ("p1", "p2", "p3")
        ]
        causes_df = root_causes.explain_spikes(
            make_df(spark, GCP_LINE_ITEMS.schema, [*baseline_rows, *spike_rows])
        )
        return values(causes_df, "spike_day", "service", "project_id")

    def test_project_wide_spike_returns_one_slice(self, spark):
        spike_rows = [
            make_cost_record(25, 100, service, "p2")
            for service in ("Compute", "Disk", "Mail")
        ]
        assert self.explain(spark, *spike_rows) == [(may_date(25), None, "p2")]

    def test_two_unrelated_spikes_return_two_specific_slices(self, spark):
        causes = self.explain(
            spark,
            make_cost_record(25, 300, "Disk", "p1"),
            make_cost_record(25, 200, "Mail", "p3"),
        )
        assert causes == [(may_date(25), "Disk", "p1"), (may_date(25), "Mail", "p3")]

    def test_project_wide_and_service_wide_spikes_return_two_slices(self, spark):
        spike_rows = [
            make_cost_record(25, 100, service, "p2")
            for service in ("Compute", "Disk", "Mail")
        ]
        spike_rows += [
            make_cost_record(25, 90, "Disk", project) for project in ("p1", "p2", "p3")
        ]
        assert self.explain(spark, *spike_rows) == [
            (may_date(25), "Disk", None),
            (may_date(25), None, "p2"),
        ]

    def test_every_spike_meets_coverage_threshold_without_redundant_slices(
        self, spark, sample_dir
    ):
        causes_df = queries.spend_spike_root_causes(spark, sample_dir)
        spikes = collect_dicts(
            causes_df.groupBy("source_system", "currency", "spike_day").agg(
                F.sum("share").alias("covered"), F.min("share").alias("least")
            )
        )
        assert spikes and all(
            spike["covered"] - spike["least"] < 0.8 <= spike["covered"]
            for spike in spikes
        )

"""Jobs over a folder of the store's Parquet tables.

Each job takes a ``SparkSession`` and the folder holding ``purchases``, ``catalogue``, ``member_scores``,
``segment_rules`` and ``playbook``, and returns a lazy DataFrame. The report window defaults to the
store's standard reporting period; pass another window to the building blocks for other periods.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import (baskets, cleaning, clustering, evaluation, features, forecast, history, offers, playbook as pb,
                         profiling, reports, rfm as rfm_ops, rules, scoring, silhouette, stats)
from ..session import stored, work_path
from ..sources import csv as csv_io
from . import side, workflows
from ..sources import tables

# Standard reporting period of the store, both ends inclusive.
REPORT_FROM = dt.date(2022, 1, 1)
REPORT_TO = dt.date(2024, 12, 31)


class Inputs:
    """Lazily read inputs of one data folder, with derived stages built once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, date_from=REPORT_FROM, date_to=REPORT_TO):
        self.spark = spark
        self.data_dir = data_dir
        self.date_from, self.date_to = cleaning.check_window(date_from, date_to)
        self._cache: dict = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def purchases(self) -> DataFrame:
        return self._memo("purchases", lambda: tables.read_purchases(self.spark, self.data_dir))

    @property
    def catalogue(self) -> DataFrame:
        return self._memo("catalogue", lambda: tables.read_catalogue(self.spark, self.data_dir))

    @property
    def playbook(self) -> DataFrame:
        return self._memo("playbook", lambda: tables.read_playbook(self.spark, self.data_dir))

    @property
    def clean(self) -> DataFrame:
        return self._memo("clean", lambda: cleaning.clean_transactions(
            self.purchases, self.catalogue, self.date_from, self.date_to))

    @property
    def rfm(self) -> DataFrame:
        """Customer RFM rows, persisted: every later stage (scores, features, reports) reads them."""
        return self._memo("rfm", lambda: rfm_ops.rfm_table(self.clean, self.date_to).persist())

    @property
    def scored(self) -> DataFrame:
        return self._memo("scored", lambda: scoring.quartile_scores(self.rfm).persist())

    @property
    def labeled(self) -> DataFrame:
        return self._memo("labeled", lambda: rules.label_segments(self.scored, rules.DEFAULT_RULES))


# ---------------------------------------------------------------- reading and cleaning

def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases with the first four columns renamed by position."""
    return cleaning.rename_positional(tables.raw_table(spark, data_dir, "purchases"))


def parse_dates(spark: SparkSession, data_dir: str, seen: Observation | None = None) -> DataFrame:
    """Every purchase line with its parsed date (NULL when invalid).

    The number of invalid dates is counted in the same pass: ``seen.get["invalid_dates"]`` after the lines have
    been computed. Without ``seen`` it is reported to the session's query listeners as ``parse_dates``.
    """
    return cleaning.observe_invalid_dates(
        cleaning.parse_dates(tables.read_purchases(spark, data_dir)), seen or Observation("parse_dates"))


def filter_report_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines dated inside the reporting period."""
    return cleaning.filter_report_window(cleaning.parse_dates(tables.read_purchases(spark, data_dir)), REPORT_FROM, REPORT_TO)


def parse_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates and failures in each text column of the purchases and the catalogue, to find and check the date column.

    Both tables are written below the checkpoint folder with their text columns as dates, and counted there.
    """
    found_in = []
    for name in ("purchases", "catalogue"):
        raw = tables.raw_table(spark, data_dir, name)
        converted = stored(cleaning.parse_date_columns(raw)[0], f"dates-{name}")
        found = cleaning.date_column_profile(converted, [c for c, kind in raw.dtypes if kind == "string"])
        found_in.append(found.select(F.lit(name).alias("table_name"), "*"))
    return found_in[0].unionByName(found_in[1])


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-window lines with catalogue attributes (left join on product id)."""
    return cleaning.enrich_products(filter_report_window(spark, data_dir), tables.read_catalogue(spark, data_dir))


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched in-window lines with their exact amount."""
    return cleaning.line_amount(enrich_products(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid purchase lines of the reporting period."""
    return Inputs(spark, data_dir).clean


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined line removed by cleaning, with its reasons, written as its own table and read back."""
    i = Inputs(spark, data_dir)
    path = f"{_out_dir(spark, 'quarantine')}/quarantine"
    cleaning.quarantine_lines(i.purchases, i.catalogue, i.date_from, i.date_to).write.parquet(path)
    return spark.read.parquet(path)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed-line counters with the default counting rules."""
    i = Inputs(spark, data_dir)
    return cleaning.cleaning_audit(i.purchases, i.catalogue, i.date_from, i.date_to, mode="default")


def cleaning_audit_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed-line counters with the alternative rules (product counters over all lines)."""
    i = Inputs(spark, data_dir)
    return cleaning.cleaning_audit(i.purchases, i.catalogue, i.date_from, i.date_to, mode="all_lines")


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with repeated ids, missing names or bad prices."""
    return cleaning.catalogue_audit(tables.read_catalogue(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw purchases and catalogue tables."""
    return profiling.null_profile(tables.raw_table(spark, data_dir, "purchases"), "purchases").unionByName(
        profiling.null_profile(tables.raw_table(spark, data_dir, "catalogue"), "catalogue"))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest valid purchase date (the default report window)."""
    return profiling.date_bounds(tables.read_purchases(spark, data_dir))


# ---------------------------------------------------------------- customers, scores and segments

def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return Inputs(spark, data_dir).rfm


def rfm_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures and recency sanity flags of an RFM run."""
    i = Inputs(spark, data_dir)
    return rfm_ops.rfm_overview(i.clean, i.date_to)


def rfm_quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rank-quartile scores with code and sum."""
    return Inputs(spark, data_dir).scored


def rfm_quartile_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile scores from approximate cut keys."""
    return scoring.approx_quartile_scores(Inputs(spark, data_dir).rfm)


def rfm_threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from fixed cut-offs."""
    return scoring.threshold_scores(Inputs(spark, data_dir).rfm)


def rfm_clip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Externally supplied scores clamped and truncated to 1..4."""
    return scoring.clip_scores(tables.read_member_scores(spark, data_dir)).select(
        "customer_id", "r", "f", "m", "rfm_segment", "rfm_score")


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers labelled with the default ranked rules."""
    return Inputs(spark, data_dir).labeled


def rfm_segments_alternative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers labelled with the alternative rule order (Potential before New)."""
    return rules.label_segments(Inputs(spark, data_dir).scored, rules.ALTERNATIVE_RULES)


def rfm_segments_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers labelled with every rule set of the segment_rules table."""
    rule_sets = rules.rule_sets_from_table(tables.read_segment_rules(spark, data_dir))
    return rules.label_with_rule_sets(Inputs(spark, data_dir).scored, rule_sets)


def classify_prescored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied scores to segment, score text and strategy."""
    return pb.classify_prescored(tables.read_member_scores(spark, data_dir), tables.read_playbook(spark, data_dir))


def rfm_code_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per three-digit score code."""
    return reports.rfm_code_distribution(Inputs(spark, data_dir).scored)


# ---------------------------------------------------------------- reports

def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, shares and mean RFM per segment."""
    return reports.segment_summary(Inputs(spark, data_dir).labeled)


def segment_summary_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, means, exact medians, revenue and shares per segment."""
    return reports.segment_summary_detailed(Inputs(spark, data_dir).labeled)


def segment_summary_detailed_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detailed summary with approximate medians."""
    return reports.segment_summary_detailed(Inputs(spark, data_dir).labeled, approx=True)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and percentage per segment label."""
    return reports.segment_distribution(Inputs(spark, data_dir).labeled)


def segment_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total customers and the Champions' shares."""
    return reports.segment_headline(segment_summary_detailed(spark, data_dir))


def segment_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment summary rows in business order."""
    return reports.segment_order(segment_summary(spark, data_dir)).select(
        "segment_label", "customer_count", "position")


def segment_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-spending customers per segment."""
    return reports.segment_top_customers(Inputs(spark, data_dir).labeled)


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per segment and product category."""
    i = Inputs(spark, data_dir)
    return reports.segment_category_mix(i.clean, i.labeled)


def cross_sell_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five products per customer that buyers of its products often buy and it doesn't yet."""
    return offers.cross_sell_offers(Inputs(spark, data_dir).clean)


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products often bought together on one receipt, as rules with confidence and lift, for bundles and shelf placement."""
    return baskets.basket_rules(baskets.baskets(Inputs(spark, data_dir).clean))


def repurchase_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer will need a product again, from the rhythm of past purchases."""
    return baskets.repurchase_reminders(Inputs(spark, data_dir).clean)


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` labelled customers by customer id (a top-n, not a sample)."""
    return Inputs(spark, data_dir).labeled.orderBy("customer_id").limit(n)


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled customer with the playbook's recommendation."""
    i = Inputs(spark, data_dir)
    return pb.customer_recommendations(i.labeled, i.playbook)


def customer_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer and recommended action."""
    return pb.customer_actions(customer_recommendations(spark, data_dir))


def campaign_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-priority customers with strategy and first action."""
    i = Inputs(spark, data_dir)
    return pb.campaign_target_list(pb.customer_recommendations(i.labeled, i.playbook), i.rfm)


def segment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes and value with their playbook texts."""
    i = Inputs(spark, data_dir)
    return pb.segment_insights(reports.segment_summary_detailed(i.labeled), i.playbook)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end segmentation: clean, measure, score, label, summarise and order the segments."""
    i = Inputs(spark, data_dir)
    ordered = reports.segment_order(reports.segment_summary(i.labeled))
    return ordered.select("position", "segment_label", "customer_count", "customer_distribution",
                          "revenue_distribution", "recency_mean", "frequency_mean", "monetary_mean")


# ---------------------------------------------------------------- distribution statistics

def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram (20 bins) of recency, frequency and monetary value."""
    return stats.histogram(Inputs(spark, data_dir).rfm, stats.RFM_METRICS, bins=20)


def metric_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each metric on a 200-point grid."""
    return stats.kernel_density(Inputs(spark, data_dir).rfm)


def metric_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness of each metric."""
    return stats.skewness(Inputs(spark, data_dir).rfm)


def metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix in long form."""
    return stats.correlation_matrix(Inputs(spark, data_dir).rfm)


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per segment and metric."""
    return stats.box_stats(Inputs(spark, data_dir).labeled, "segment_label")


def metric_joint_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment in a 10 x 10 x 10 grid of recency, frequency and monetary value."""
    return stats.joint_grid(Inputs(spark, data_dir).labeled, stats.RFM_METRICS, "segment_label", bins=10)


# ---------------------------------------------------------------- features and clustering

class ClusterRun(Inputs):
    """Inputs plus the clustering stages (features, scaler, fits), built once per job."""

    k = 4
    restarts = 10
    max_iter = 300
    seed = 42

    @property
    def log_features(self) -> DataFrame:
        return self._memo("log_features", lambda: features.log_features(self.rfm))

    @property
    def scaler(self) -> DataFrame:
        return self._memo("scaler", lambda: features.fit_robust_scaler(self.log_features))

    @property
    def scaled(self) -> DataFrame:
        return self._memo("scaled", lambda: features.apply_robust_scaler(self.log_features, self.scaler).persist())

    @property
    def fit(self) -> clustering.KMeansFit:
        return self._memo("fit", lambda: clustering.fit_kmeans(
            self.scaled, k=self.k, restarts=self.restarts, max_iter=self.max_iter, seed=self.seed))

    @property
    def fixed_assignments(self) -> DataFrame:
        """Assignments to the store's reference centroids (a fixed, reviewed set of four)."""
        return self._memo("fixed", lambda: clustering.assign(
            self.scaled, clustering.centroids_frame(self.spark, REFERENCE_CENTROIDS)))

    @property
    def named_clusters(self) -> DataFrame:
        return self._memo("named", lambda: clustering.cluster_names(self.fixed_assignments, 4))

    @property
    def clustered_rfm(self) -> DataFrame:
        return self.named_clusters.join(self.rfm, "customer_id")


# Reference centroids (recency_log_scaled, frequency_scaled, monetary_log_scaled), best to worst, used to
# drive the cluster reports deterministically: 0 Loyal, 1 Regular, 2 At-Risk, 3 Lost.
REFERENCE_CENTROIDS = [(-0.8, 0.8, 0.6), (0.0, 0.2, 0.1), (0.6, -0.4, -0.3), (1.2, -0.8, -1.0)]


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transformed recency and monetary value, frequency unchanged."""
    return ClusterRun(spark, data_dir).log_features


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features centred on their median and divided by their IQR (exact quartiles); the fit is recorded."""
    run = ClusterRun(spark, data_dir)
    side.record_table(spark, "robust_scale", "scaler", run.scaler)
    return run.scaled


def robust_scale_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust scaling with approximate quartiles."""
    run = ClusterRun(spark, data_dir)
    scaled, scaler = features.robust_scale(run.log_features, approx=True)
    side.record_table(spark, "robust_scale_approx", "scaler", scaler)
    return scaled


def metric_histogram_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram (30 bins) of the scaled features."""
    return stats.histogram(ClusterRun(spark, data_dir).scaled, features.SCALED, bins=30)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-Means (k = 4, 10 seeded restarts, up to 300 iterations): cluster and squared distance.

    The chosen fit's centroids and inertia are recorded as side tables.
    """
    fit = ClusterRun(spark, data_dir).fit
    side.record_table(spark, "kmeans_clusters", "centroids", fit.centroids)
    side.record_value(spark, "kmeans_clusters", "inertia", fit.inertia)
    return fit.assignments


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest reference centroid and squared distance per customer; the inertia is recorded."""
    assigned = ClusterRun(spark, data_dir).fixed_assignments.persist()
    side.record_table(spark, "kmeans_assign", "inertia", assigned.agg(F.sum("sq_distance").alias("inertia")))
    return assigned


def cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names, best to worst, for the reference-centroid assignment."""
    return ClusterRun(spark, data_dir).named_clusters


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment-style summary per named cluster."""
    run = ClusterRun(spark, data_dir)
    summary = reports.segment_summary(run.clustered_rfm, group_col="cluster")
    names = run.named_clusters.select("cluster", "cluster_label").distinct()
    return summary.join(F.broadcast(names), "cluster", "left").select(
        "cluster", "cluster_label", "customer_count", "customer_distribution", "revenue_distribution",
        "recency_mean", "frequency_mean", "monetary_mean")


def cluster_summary_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detailed summary per named cluster."""
    return reports.segment_summary_detailed(ClusterRun(spark, data_dir).clustered_rfm, group_col="cluster_label")


def cluster_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and percentage per named cluster."""
    return reports.segment_distribution(ClusterRun(spark, data_dir).clustered_rfm, group_col="cluster_label")


def cluster_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per named cluster and metric."""
    return stats.box_stats(ClusterRun(spark, data_dir).clustered_rfm, "cluster_label")


def cluster_joint_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per named cluster in a 10 x 10 x 10 grid of the scaled features."""
    run = ClusterRun(spark, data_dir)
    grid_input = run.scaled.join(run.named_clusters, "customer_id")
    return stats.joint_grid(grid_input, features.SCALED, "cluster_label", bins=10,
                            names=["recency_bin", "frequency_bin", "monetary_bin"])


def segment_cluster_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rule segments and named clusters overlap."""
    run = ClusterRun(spark, data_dir)
    return reports.crosstab(run.labeled, run.named_clusters)


def _silhouette_of_segments(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    run = ClusterRun(spark, data_dir)
    return silhouette.silhouettes(run.scaled, run.labeled.select("customer_id", "segment_label"),
                                  ["segment_label"], mode=mode)


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean silhouette of the rule segments (all pairs, computed block by block)."""
    return _silhouette_of_segments(spark, data_dir, "exact").select("silhouette", "customers", "groups")


def silhouette_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the rule segments estimated from 2000 hash-chosen customers scored against all."""
    return _silhouette_of_segments(spark, data_dir, "sampled").select(
        "silhouette", F.col("scored").alias("sample_size"), "customers")


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the rule segments with squared Euclidean distance (linear time)."""
    return _silhouette_of_segments(spark, data_dir, "squared").select("silhouette", "customers", "groups")


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule segments against reference-centroid clusters: groups, silhouette and the better method."""
    run = ClusterRun(spark, data_dir)
    labels = run.labeled.select("customer_id", F.col("segment_label").alias("rules")).join(
        run.fixed_assignments.select("customer_id", F.col("cluster").alias("kmeans")), "customer_id")
    return evaluation.compare_methods(run.scaled, labels, ["rules", "kmeans"])


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette of all customers for every k from 2 to 10, each with ten restarts."""
    run = ClusterRun(spark, data_dir)
    return evaluation.kmeans_sweep(run.scaled, range(2, 11), restarts=run.restarts, seed=run.seed)


# ---------------------------------------------------------------- history

def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between segments from 2023 to 2024 (each year segmented on its own)."""
    i = Inputs(spark, data_dir)
    return history.segment_migration(i.purchases, i.catalogue, (dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
                                     (dt.date(2024, 1, 1), dt.date(2024, 12, 31)))


def monthly_segment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment sizes and revenue at every month end of the reporting period."""
    i = Inputs(spark, data_dir)
    return history.monthly_segment_snapshots(i.purchases, i.catalogue, i.date_from, i.date_to)


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segment as validity periods, so that a campaign can be judged by the segment of its time."""
    i = Inputs(spark, data_dir)
    return history.segment_history(history.labeled_snapshots(i.purchases, i.catalogue, i.date_from, i.date_to))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the raw purchases and catalogue."""
    return profiling.data_quality_report(tables.raw_table(spark, data_dir, "purchases"),
                                         tables.raw_table(spark, data_dir, "catalogue"), REPORT_FROM, REPORT_TO)


# ---------------------------------------------------------------- end-to-end runs and exports

def _out_dir(spark: SparkSession, name: str) -> str:
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex}")


def segment_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full segmentation run with written outputs; returns the ordered segment summary as written."""
    i = Inputs(spark, data_dir)
    run = workflows.segment_report(i.purchases, i.catalogue, _out_dir(spark, "segment-report"),
                                   i.date_from, i.date_to)
    return run.summary


def segment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full export run; returns the customer export as read back from its CSV files."""
    i = Inputs(spark, data_dir)
    run = workflows.segment_export(tables.raw_table(spark, data_dir, "purchases"),
                                   tables.raw_table(spark, data_dir, "catalogue"), i.purchases, i.catalogue,
                                   _out_dir(spark, "segment-export"), dt.date.today(), i.date_from, i.date_to)
    return run.summary


def export_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers exported to a dated CSV and read back."""
    path = csv_io.export_customer_segments(Inputs(spark, data_dir).labeled, _out_dir(spark, "customers"),
                                           dt.date.today())
    return csv_io.read_export(spark, path, csv_io.CUSTOMER_EXPORT_SCHEMA)


def export_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detailed segment summary exported to one dated CSV file and read back."""
    path = csv_io.export_segment_summary(segment_summary_detailed(spark, data_dir), _out_dir(spark, "summary"),
                                         dt.date.today())
    return csv_io.read_export(spark, path, csv_io.SUMMARY_EXPORT_SCHEMA)


def cluster_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering evaluation; returns the comparison of rule segments and the fitted clusters."""
    run = ClusterRun(spark, data_dir)
    result = workflows.cluster_evaluation(run.rfm, run.labeled)
    return result["comparison"]


def kmeans_predict_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters learned on 2023 customers, applied to 2024 customers."""
    i = Inputs(spark, data_dir)
    clean = cleaning.clean_transactions(i.purchases, i.catalogue, dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    periods = history.rfm_for_periods(clean, [("train", dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
                                              ("new", dt.date(2024, 1, 1), dt.date(2024, 12, 31))]).persist()
    train = periods.filter(F.col("period") == "train").drop("period")
    new = periods.filter(F.col("period") == "new").drop("period")
    return workflows.predict_new_customers(train, new)[0]


def return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer of the first 33 months is to buy again in the next three, so that win-back offers go where they matter.

    The fitted model is saved below the checkpoint folder to score customers later, and its quality on a period that it
    wasn't fitted to is recorded.
    """
    as_of = dt.date(2024, 9, 30)
    found = forecast.forecast_returns(Inputs(spark, data_dir, REPORT_FROM, as_of).clean, as_of)
    if found.model:
        found.model.save(f"{_out_dir(spark, 'return-forecast')}/model")
    if found.quality:
        side.record_table(spark, "return_forecast", "quality", found.quality)
    return found.customers


def segment_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, active customers and lines of each current segment over the reporting period."""
    i = Inputs(spark, data_dir)
    return reports.segment_value_trend(i.clean, i.labeled)


def rfm_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM values and days since the first purchase, to tell new customers from long-standing ones."""
    i = Inputs(spark, data_dir)
    return rfm_ops.rfm_tenure(i.clean, i.date_to)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month return in later months, and what they spend."""
    i = Inputs(spark, data_dir)
    return rfm_ops.cohort_retention(i.clean, i.date_to)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product categories that each segment prefers, to pick products for campaigns."""
    i = Inputs(spark, data_dir)
    return reports.category_affinity(i.clean, i.labeled)


def outlier_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose recency, frequency or monetary value is unusual for their segment."""
    return stats.outlier_customers(Inputs(spark, data_dir).labeled, "segment_label")


def metric_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in a 10 x 10 grid of each pair of metrics: the numbers behind a pair plot."""
    return stats.pair_grid(Inputs(spark, data_dir).rfm)


def evaluation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the clustering evaluation: metrics, sweep over k, centroids and both methods' silhouettes."""
    run = ClusterRun(spark, data_dir)
    return evaluation.evaluation_results(run.rfm, run.labeled, run.scaled, k=run.k, restarts=run.restarts, seed=run.seed)

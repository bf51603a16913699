"""DuckDB reference queries used to test ``flightlens.queries.evaluation``."""

from flightlens.queries.cleaning_sql import FLIGHTS, expand_template

LABEL_SCORES = f"""
SELECT DISTINCT flight_id, model, split, score, delayed AS label, flight_date, origin, airline_code
FROM score_log JOIN ({FLIGHTS}) USING (flight_id) WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)"""


def confusion_metrics_sql(prediction_expr: str) -> str:
    """Return SQL aggregates over scored rows for the confusion matrix, accuracy, precision, recall and F1."""
    return f"""
    count(*) FILTER (label = 0 AND NOT {prediction_expr}) AS tn, count(*) FILTER (label = 0 AND {prediction_expr}) AS fp,
    count(*) FILTER (label = 1 AND NOT {prediction_expr}) AS fn, count(*) FILTER (label = 1 AND {prediction_expr}) AS tp,
    (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def _ranked_scores_sql(source: str, group_cols: str) -> str:
    """Return a subquery that adds cumulative counts, precision and recall, using each row's score as the threshold."""
    return f"""(
    SELECT *, (sum(label) OVER downwards)::BIGINT AS hits, count(*) OVER downwards AS flagged,
           flagged - hits AS false_alarms, sum(label) OVER everyone AS all_positives,
           sum(1 - label) OVER everyone AS all_negatives,
           sum(1 - label) OVER (PARTITION BY {group_cols}, score) AS tied_negatives,
           hits / flagged AS p, coalesce(hits / nullif(all_positives, 0), 0) AS r
    FROM {source} WINDOW everyone AS (PARTITION BY {group_cols}), downwards AS (PARTITION BY {group_cols} ORDER BY score DESC))"""


def _best_f1_sql(source: str, group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, score AS threshold, p AS precision, r AS recall, 2 * p * r / (p + r + 1e-9) AS f1
    FROM {_ranked_scores_sql(source, group_cols)} QUALIFY row_number() OVER (PARTITION BY {group_cols} ORDER BY f1 DESC, score) = 1"""


def _group_metrics_sql(group_key: str) -> str:
    scores_subquery = f"(SELECT s.*, {group_key} AS member_of, threshold FROM s JOIN best USING (model, split))"
    return f"""
    WITH {_SCORED_CTES}
    SELECT model, split, member_of, count(*) AS n, avg(label) AS delay_rate, avg(score) AS mean_score,
           {confusion_metrics_sql("score >= threshold")}, {_AUC_AGGREGATES}
    FROM {_ranked_scores_sql(scores_subquery, "model, split, member_of")} GROUP BY model, split, member_of"""


def _top_group_metrics_sql(group_key: str, prefix: str) -> str:
    return f"""
    SELECT model, split, '{prefix}' || member_of AS group_name, n,
           {expand_template('CASE WHEN n >= 200 THEN g."@" END AS "@"', ["accuracy", "precision", "recall", "f1", "auc"])}
    FROM ({_group_metrics_sql(group_key)}) g
    QUALIFY row_number() OVER (PARTITION BY model, split ORDER BY n DESC, member_of) <= 5"""


_AUC_AGGREGATES = """
avg((all_negatives - false_alarms + tied_negatives / 2) / nullif(all_negatives, 0)) FILTER (label = 1) AS auc,
coalesce(avg(p) FILTER (label = 1), 0) AS ap"""

_SCORED_CTES = f"""
s AS ({LABEL_SCORES}),
ranked AS {_ranked_scores_sql("s", "model, split")},
points AS (
    SELECT DISTINCT model, split, score, hits, false_alarms, flagged, all_positives, all_negatives, p, r FROM ranked
),
best AS ({_best_f1_sql("s", "model, split")})"""

CLASSIFICATION_METRICS = f"""
SELECT model, split, count(*) AS n, {confusion_metrics_sql("score > 0.5")} FROM ({LABEL_SCORES}) GROUP BY model, split"""

SCORE_CALIBRATION = f"""
SELECT model, split, least(floor(score * 10), 9)::INT AS band, count(*) AS n, avg(score) AS mean_score,
       avg(label) AS delay_rate, avg(score - label) AS overestimate
FROM ({LABEL_SCORES}) GROUP BY ALL"""

ROC_CURVE = f"""
WITH {_SCORED_CTES},
corners AS (
    SELECT model, split, false_alarms AS fp, hits AS tp, score AS threshold, all_positives, all_negatives
    FROM points WINDOW curve AS (PARTITION BY model, split ORDER BY score DESC)
    QUALIFY coalesce({expand_template("2 * @ <> lag(@) OVER curve + lead(@) OVER curve", ["fp", "tp"], " OR ")}, true)
    UNION ALL SELECT DISTINCT model, split, 0, 0, NULL, all_positives, all_negatives FROM points
)
SELECT model, split, fp, tp, threshold, fp / nullif(all_negatives, 0) AS fpr, tp / nullif(all_positives, 0) AS tpr
FROM corners"""

PR_CURVE = f"""
WITH {_SCORED_CTES}
SELECT model, split, flagged, hits AS tp, score AS threshold, p AS precision, r AS recall FROM points
UNION ALL SELECT DISTINCT model, split, 0, 0, 1, 1, 0 FROM points"""

COMPARE_MODELS = f"""
WITH {_SCORED_CTES}
SELECT * EXCLUDE (tn, fp, fn, tp) FROM (
    SELECT model, split, count(*) AS n, sum(label)::BIGINT AS positives, {confusion_metrics_sql("score > 0.5")}, {_AUC_AGGREGATES}
    FROM ranked GROUP BY model, split
)"""

BEST_F1_THRESHOLD = f"WITH {_SCORED_CTES} FROM best"

RECALL_TARGET_THRESHOLD = f"""
WITH {_SCORED_CTES},
picks AS (
    SELECT model, split, unnest(['highest', 'lowest']) AS pick, unnest([max(score), min(score)]) AS threshold
    FROM points WHERE 5 * hits >= 3 * all_positives AND all_positives > 0 GROUP BY model, split
)
SELECT * EXCLUDE (tn, fp, fn, tp, accuracy) FROM (
    SELECT model, split, pick, threshold, {confusion_metrics_sql("score >= threshold")}
    FROM s JOIN picks USING (model, split) GROUP BY model, split, pick, threshold
)"""

METRICS_AT_THRESHOLDS = f"""
WITH {_SCORED_CTES},
rules AS (
    SELECT model, split, unnest(['low', 'half', 'best_f1']) AS rule, unnest([0.35, 0.5, b.threshold]) AS threshold
    FROM best b
)
SELECT model, split, rule, threshold, {confusion_metrics_sql("score >= threshold")}
FROM s JOIN rules USING (model, split) GROUP BY model, split, rule, threshold"""

PER_ORIGIN_METRICS = _top_group_metrics_sql("origin", "Origin=")
PER_AIRLINE_METRICS = _top_group_metrics_sql("airline_code", "Airline_code=")

_F1_TEMPLATE = """coalesce(2 * count(*) FILTER (label = 1 AND score >= @)
    / nullif(sum(label) + count(*) FILTER (score >= @), 0), 0)"""

PER_GROUP_THRESHOLDS = f"""
WITH {_SCORED_CTES},
members AS (
    SELECT *, 'Origin=' || origin AS group_name FROM s UNION ALL SELECT *, 'Airline_code=' || airline_code FROM s
),
own AS ({_best_f1_sql("members", "model, split, group_name")}),
tuned AS (
    SELECT members.*, best.threshold AS shared,
           CASE WHEN count(*) OVER (PARTITION BY model, split, group_name) >= 200
                THEN own.threshold ELSE best.threshold END AS chosen
    FROM members JOIN best USING (model, split) JOIN own USING (model, split, group_name)
)
SELECT model, split, group_name, count(*) AS n, chosen AS threshold,
       {expand_template(_F1_TEMPLATE, ["chosen"])} AS own_f1, {expand_template(_F1_TEMPLATE, ["shared"])} AS global_f1
FROM tuned GROUP BY model, split, group_name, chosen"""

MONTHLY_MODEL_METRICS = f"""
SELECT model, split, member_of AS month_start, n, delay_rate, mean_score, "precision", recall, f1, auc, ap
FROM ({_group_metrics_sql("date_trunc('month', flight_date)::DATE")})"""

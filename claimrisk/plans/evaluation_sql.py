"""DuckDB reference queries for the screening models' metrics, curves and costs."""

from claimrisk.plans.shared_sql import LABELLED_PROVIDERS

_SCORES = "(SELECT DISTINCT * FROM screening_scores WHERE score IS NOT NULL)"
_LABELLED_PREDICTIONS = f"""(
    SELECT *, (score > 0.5)::INT AS prediction FROM {_SCORES} JOIN {LABELLED_PROVIDERS} USING (provider)
)"""
_CONFUSION_COUNTS = f"""(
    SELECT model_name,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (label = 1 AND prediction = 1) AS tp
    FROM {_LABELLED_PREDICTIONS} GROUP BY model_name
)"""
_CURVE_POINTS = f"""(
    SELECT *, max(tp) OVER model AS positives, max(fp) OVER model AS negatives
    FROM (
        SELECT model_name, dense_rank() OVER down AS point_no, score AS threshold,
               sum(label) OVER down::BIGINT AS tp, sum(1 - label) OVER down::BIGINT AS fp
        FROM {_LABELLED_PREDICTIONS} WINDOW down AS (PARTITION BY model_name ORDER BY score DESC)
        UNION
        SELECT model_name, 0, NULL, 0, 0 FROM {_LABELLED_PREDICTIONS})
    WINDOW model AS (PARTITION BY model_name)
)"""

CONFUSION_COST_CELLS_SQL = f"""
SELECT model_name, cell, provider_count,
       provider_count / sum(provider_count) OVER (PARTITION BY model_name) AS share_of_all,
       provider_count / nullif(
           sum(provider_count) OVER (PARTITION BY model_name, cell IN ('FN', 'TP')), 0)
           AS share_of_class,
       provider_count * price AS cost
FROM (
    SELECT model_name, unnest(['TN', 'FP', 'FN', 'TP']) AS cell,
           unnest([tn, fp, fn, tp]) AS provider_count, unnest([0, 100000, 589000, -589000]) AS price
    FROM {_CONFUSION_COUNTS})
"""

MODEL_SCORECARD_SQL = f"""
WITH cards AS (
    SELECT *, (tn + tp) / (tn + fp + fn + tp) AS accuracy,
           tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
           if(tp = 0, 0, 1.25 * precision * recall / (0.25 * precision + recall)) AS f_half,
           if(tp = 0, 0, 2 * precision * recall / (precision + recall)) AS f1,
           if(tp = 0, 0, 5 * precision * recall / (4 * precision + recall)) AS f2,
           (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS balanced_accuracy,
           100000 * fp + 589000 * (fn - tp) AS provider_cost,
           100000 * fp + 3800 * (fn - tp) AS claim_cost
    FROM {_CONFUSION_COUNTS})
SELECT cards.*, base.provider_cost - cards.provider_cost AS provider_saving,
       base.claim_cost - cards.claim_cost AS claim_saving
FROM cards LEFT JOIN cards base ON base.model_name = 'baseline'
"""

PER_CLASS_REPORT_SQL = f"""
WITH classes AS (
    SELECT model_name, row_kind, hits / greatest(predicted, 1) AS precision,
           hits / greatest(support, 1) AS recall,
           2 * hits / greatest(predicted + support, 1) AS f1, support
    FROM (
        SELECT model_name, unnest(['negative', 'positive']) AS row_kind, unnest([tn, tp]) AS hits,
               unnest([tn + fn, tp + fp]) AS predicted, unnest([tn + fp, tp + fn]) AS support
        FROM {_CONFUSION_COUNTS}))
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

ROC_CURVE_SQL = f"""
SELECT model_name, point_no, threshold, tp, fp,
       tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM {_CURVE_POINTS}
"""

PRECISION_RECALL_CURVE_SQL = f"""
SELECT model_name, point_no, threshold, tp, fp,
       if(point_no = 0, 1, tp / (tp + fp)) AS precision,
       if(point_no = 0, 0, tp / nullif(positives, 0)) AS recall
FROM {_CURVE_POINTS}
"""

CURVE_AREAS_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS midrank
    FROM {_LABELLED_PREDICTIONS}),
roc AS (
    SELECT model_name, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
           avg(label) AS prevalence,
           (sum(label * midrank) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS roc_area
    FROM ranked GROUP BY model_name),
strips AS (
    SELECT model_name,
           (recall - lag(recall) OVER down) * (precision + lag(precision) OVER down) / 2 AS area
    FROM ({PRECISION_RECALL_CURVE_SQL}) WINDOW down AS (PARTITION BY model_name ORDER BY point_no))
SELECT * FROM roc JOIN (SELECT model_name, sum(area) AS pr_area FROM strips GROUP BY 1)
USING (model_name)
"""

CHEAPEST_THRESHOLD_SQL = f"""
SELECT model_name, miss_price, threshold, tp, fp, positives - tp AS fn,
       100000 * fp + miss_price * (fn - tp) AS cost
FROM (SELECT *, unnest([589000, 3800])::BIGINT AS miss_price FROM {_CURVE_POINTS})
QUALIFY row_number() OVER (PARTITION BY model_name, miss_price ORDER BY cost, tp + fp) = 1
"""

MAJORITY_VOTE_SQL = f"""
SELECT provider, count(*) AS votes, count(*) FILTER (score > 0.5) AS positive_votes,
       (positive_votes > votes / 2)::INT AS prediction
FROM {_SCORES} GROUP BY provider
"""

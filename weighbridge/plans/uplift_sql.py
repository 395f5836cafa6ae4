"""DuckDB reference queries for the uplift jobs that do not train a model."""

_SCORES = (
    "SELECT DISTINCT *, probability[2] AS score FROM score_log WHERE score IS NOT NULL"
)

_LATEST_SCORES = f"""
    SELECT * FROM ({_SCORES}) WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, side ORDER BY score_id DESC) = 1
"""

_HAS_OBSERVED_LABEL = "treatment = if(side = 'treated', 1, 0) AND label IN (0, 1)"

ALL_LABELED_SCORES = f"SELECT * FROM ({_SCORES}) WHERE {_HAS_OBSERVED_LABEL}"

LATEST_LABELED_SCORES = f"SELECT * FROM ({_LATEST_SCORES}) WHERE {_HAS_OBSERVED_LABEL}"

UPLIFT_WITH_OUTCOME = f"""
    WITH newest AS ({_LATEST_SCORES})
    SELECT customer_id, t.score AS treated_prob, u.score AS untreated_prob,
           round(t.score - u.score, 9) AS uplift, t.campaign_id, t.treatment, t.label
    FROM newest t JOIN newest u USING (customer_id)
    WHERE t.side = 'treated' AND u.side = 'untreated'
"""

CUSTOMER_UPLIFT = f"""
    SELECT customer_id, treated_prob, untreated_prob, uplift FROM ({UPLIFT_WITH_OUTCOME})
"""

CLASS_WEIGHTS = """
    SELECT subject_id, label,
           if(label IN (0, 1), count(*) OVER () / count(*) OVER (PARTITION BY label), NULL)
               AS class_weight
    FROM subjects
"""

FEATURE_VECTORS = r"""
    SELECT subject_id, features, treatment, label
    FROM (SELECT *, list_value(*COLUMNS('^feature\d+$')) AS features FROM subjects)
    WHERE len([value FOR value IN features IF value IS NULL OR isnan(value)]) = 0
"""

ARM_SUMMARY = """
    SELECT campaign_id, if(treatment = 1, 'treated', 'untreated') AS arm, count(*) AS n_subjects,
           count(*) FILTER (label IN (0, 1)) AS n_labelled,
           count(*) FILTER (label = 1) AS n_positive,
           avg(label) FILTER (label IN (0, 1)) AS response_rate
    FROM subjects WHERE treatment IN (0, 1) GROUP BY ALL
"""

# Uses the Mann-Whitney rank-sum formula; tied scores get their average rank.
ROC_AUC = f"""
    WITH scoped AS (
        SELECT side, unnest([campaign_id, NULL]) AS campaign_id, score, label
        FROM ({LATEST_LABELED_SCORES})
    ), ranked AS (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
        FROM scoped WINDOW by_score AS (PARTITION BY side, campaign_id ORDER BY score)
    )
    SELECT side, campaign_id, count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative,
           (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked GROUP BY side, campaign_id
"""

CALIBRATION = f"""
    SELECT side, least(floor(10 * score), 9)::INT AS band, count(*) AS n, avg(score) AS mean_score,
           avg(label) AS response_rate, avg((score - label) ** 2) AS squared_error
    FROM ({LATEST_LABELED_SCORES}) GROUP BY ALL
"""

GAIN_DECILES = f"""
    WITH ranked AS (
        SELECT *, 10 * (row_number() OVER (ORDER BY uplift DESC, customer_id) - 1)
                      // count(*) OVER () + 1 AS decile
        FROM ({UPLIFT_WITH_OUTCOME}) WHERE treatment IN (0, 1) AND label IN (0, 1)
    ), deciles AS (
        SELECT decile::INT AS decile, avg(uplift) AS mean_uplift,
               count(*) FILTER (treatment = 1) AS n_treated,
               count(*) FILTER (treatment = 0) AS n_control,
               count(*) FILTER (treatment = 1 AND label = 1) AS treated_positive,
               count(*) FILTER (treatment = 0 AND label = 1) AS control_positive
        FROM ranked GROUP BY ALL
    )
    SELECT *, sum(treated_positive) OVER so_far
              - sum(control_positive) OVER so_far * sum(n_treated) OVER so_far
                / nullif(sum(n_control) OVER so_far, 0) AS gain
    FROM deciles WINDOW so_far AS (ORDER BY decile)
"""

TARGET_LIST = f"""
    SELECT customer_id, campaign_id, uplift,
           row_number() OVER (PARTITION BY campaign_id ORDER BY uplift DESC, customer_id) AS rank
    FROM ({UPLIFT_WITH_OUTCOME})
    QUALIFY rank <= ceil(count(*) OVER (PARTITION BY campaign_id) / 10) AND uplift > 0
"""

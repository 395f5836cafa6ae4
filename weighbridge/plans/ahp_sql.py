"""DuckDB reference queries for the AHP weighting and ranking jobs with default parameters."""

from weighbridge.operators.ahp.preferences import STANDARD_WEIGHTS


def _expand_per_criterion(template: str, separator: str = ", ") -> str:
    """Format the template for each criterion ``c`` and standard weight ``w``; join the results."""
    return separator.join(
        template.format(c=name, w=f"{weight}::DOUBLE")
        for name, weight in STANDARD_WEIGHTS.items()
    )


def _scored_sql(alternatives: str) -> str:
    return f"""
        SELECT *, {_expand_per_criterion("coalesce({c}_part, 0)", " + ")} AS score
        FROM (SELECT *, {_expand_per_criterion("{c} / sum({c}) OVER () * {w} AS {c}_part")} FROM {alternatives})
    """


def _log_rescaled_sql(column: str) -> str:
    return f"ln(nullif({column}, 0)) / nullif(ln(nullif(max({column}) OVER (), 0)), 0)"


_SCORED_BIDS = _scored_sql("bids")

SHARES = f"SELECT bid_id, {_expand_per_criterion('{c} / sum({c}) OVER () AS {c}_share')} FROM bids"

RANKING = f"""
    SELECT bid_id, {_expand_per_criterion("{c}_part")}, score, {_log_rescaled_sql("score")} AS rescaled_score,
           row_number() OVER (ORDER BY score DESC, bid_id) AS rank
    FROM ({_SCORED_BIDS})
"""

LOG_RESCALED = f"""
    SELECT bid_id, {_expand_per_criterion(_log_rescaled_sql("{c}_part") + " AS {c}_rescaled")},
           {_log_rescaled_sql("score")} AS score_rescaled
    FROM ({_SCORED_BIDS})
"""

RELATIVE_TO_BEST = f"""
    SELECT bid_id, {_expand_per_criterion("{c}_part / max({c}_part) OVER () AS {c}_rel")},
           score / nullif(max(score) OVER (), 0) AS score_rel
    FROM ({_SCORED_BIDS})
"""

EXACT_PERCENTILE = f"""
    SELECT bid_id, score, cume_dist() OVER (ORDER BY score) AS standing FROM ({_SCORED_BIDS})
"""

_SUPPLIERS = f"""(
    SELECT supplier_id, count(*) AS n_bids, {_expand_per_criterion("avg({c}) AS {c}")}
    FROM bids WHERE supplier_id IS NOT NULL GROUP BY supplier_id
)"""

SUPPLIER_RANKING = f"""
    SELECT supplier_id, n_bids, score, row_number() OVER (ORDER BY score DESC, supplier_id) AS rank
    FROM ({_scored_sql(_SUPPLIERS)})
"""

SENSITIVITY = f"""
    WITH scenarios AS (
        SELECT *, {_expand_per_criterion("if(criterion = '{c}', weight_pct / 100, 1) AS {c}_factor")}
        FROM unnest([{_expand_per_criterion("'{c}'")}]) c(criterion), unnest([50, 80, 125, 200]) p(weight_pct)
    ), reranked AS (
        SELECT criterion, weight_pct, bid_id, rank,
               ({_expand_per_criterion("coalesce({c}_part, 0) * {c}_factor", " + ")})
                   / ({_expand_per_criterion("{w} * {c}_factor", " + ")}) AS new_score,
               row_number() OVER (
                   PARTITION BY criterion, weight_pct ORDER BY new_score DESC, bid_id)
                   AS new_rank
        FROM scenarios, ({RANKING})
    )
    SELECT criterion, weight_pct, arg_min(bid_id, new_rank) AS winner_id,
           max(new_score) AS winner_score,
           (count(*) FILTER (rank <= 100 AND new_rank <= 100))::INT AS n_kept
    FROM reranked GROUP BY ALL
"""

_JUDGMENT_CTES = """
    sizes AS (
        SELECT parent_path, tree, count(*) AS n FROM criteria GROUP BY ALL
    ), checked AS (
        SELECT DISTINCT j.*, coalesce(a.criterion <> b.criterion, false) AS is_pair
        FROM judgments j
        LEFT JOIN criteria a ON a.parent_path = j.parent_path AND a.criterion = crit_a
        LEFT JOIN criteria b ON b.parent_path = j.parent_path AND b.criterion = crit_b
    ), marked AS (
        SELECT *, is_pair AND judgment_id = max(judgment_id) OVER (
                   PARTITION BY profile_id, parent_path, list_sort([crit_a, crit_b])) AS counts
        FROM checked
    ), audited AS (
        SELECT profile_id, parent_path, count(*) AS n_judgments,
               count(*) FILTER (NOT is_pair) AS n_ignored,
               count(*) FILTER (is_pair AND NOT counts) AS n_replaced,
               count(*) FILTER (counts AND coalesce(ratio, 0) <= 0) AS n_bad_ratio,
               coalesce(max(n * (n - 1) // 2), 0) - count(*) FILTER (counts) AS n_missing,
               coalesce(max(n), 0) > 1 AND n_bad_ratio = 0 AND n_missing = 0 AS complete
        FROM marked LEFT JOIN sizes USING (parent_path) GROUP BY profile_id, parent_path
    ), cells AS (
        SELECT profile_id, parent_path, complete, unnest([crit_a, crit_b]) AS line,
               unnest([crit_b, crit_a]) AS criterion, unnest([ratio, 1 / ratio]) AS entry
        FROM marked JOIN audited USING (profile_id, parent_path) WHERE counts AND ratio > 0
    )
"""

JUDGMENT_AUDIT = f"WITH {_JUDGMENT_CTES} SELECT * FROM audited"

MATRIX_CELLS = f"WITH {_JUDGMENT_CTES} SELECT * FROM cells"


def _eigenvector_sql(cells_sql: str) -> str:
    """Build a power iteration query for matrices defined by their off-diagonal cells."""
    return f"""
        WITH RECURSIVE matrix AS MATERIALIZED (
            WITH given AS ({cells_sql})
            SELECT profile_id, parent_path, line, criterion, entry FROM given
            UNION SELECT profile_id, parent_path, line, line, 1 FROM given
        ), powers AS (
            SELECT DISTINCT profile_id, parent_path, criterion, 0 AS step, 1::DOUBLE AS weight,
                   0::DOUBLE AS lambda_max
            FROM matrix
            UNION ALL
            SELECT profile_id, parent_path, line, step + 1,
                   sum(entry * weight) / sum(sum(entry * weight)) OVER one_set,
                   sum(sum(entry * weight)) OVER one_set
            FROM powers JOIN matrix USING (profile_id, parent_path, criterion)
            WHERE step < 200 GROUP BY profile_id, parent_path, line, step
            WINDOW one_set AS (PARTITION BY profile_id, parent_path)
        )
        SELECT * FROM powers WHERE step = 200
    """


_EIGENVECTORS = _eigenvector_sql(f"SELECT * FROM ({MATRIX_CELLS}) WHERE complete")

LOCAL_WEIGHTS = f"""
    SELECT profile_id, parent_path, criterion, round(weight + 1e-9, 4) AS weight FROM ({_EIGENVECTORS})
"""

CONSISTENCY = f"""
    SELECT *, round(greatest(lambda_max - n, 0) / (n - 1)
                    / [1, 1, 0.4914, 0.8286, 1.0591, 1.1797][n], 4) AS consistency_ratio,
           consistency_ratio <= 0.1 AS consistent
    FROM (
        SELECT profile_id, parent_path, count(*)::INT AS n, max(lambda_max) AS lambda_max
        FROM ({_EIGENVECTORS}) GROUP BY ALL
    )
"""

JUDGMENT_DEVIATIONS = f"""
    WITH solved AS MATERIALIZED ({_EIGENVECTORS})
    SELECT profile_id, parent_path, line AS crit_a, criterion AS crit_b, entry AS ratio,
           a.weight / b.weight AS implied_ratio,
           greatest(entry / implied_ratio, implied_ratio / entry) AS deviation
    FROM ({MATRIX_CELLS})
    JOIN ({CONSISTENCY}) USING (profile_id, parent_path)
    JOIN (SELECT * RENAME (criterion AS line) FROM solved) a USING (profile_id, parent_path, line)
    JOIN solved b USING (profile_id, parent_path, criterion)
    WHERE NOT consistent AND line < criterion
"""

# A consensus matrix has no single profile, so its profile_id column holds the profile count.
_CONSENSUS_CELLS = f"""
    SELECT count(*) AS profile_id, parent_path, line, criterion, geomean(entry) AS entry
    FROM ({MATRIX_CELLS}) JOIN ({CONSISTENCY}) USING (profile_id, parent_path)
    WHERE consistent GROUP BY parent_path, line, criterion
"""

CONSENSUS_WEIGHTS = f"""
    SELECT parent_path, criterion, profile_id AS n_profiles, weight
    FROM ({_eigenvector_sql(_CONSENSUS_CELLS)})
"""

LEAF_WEIGHTS = f"""
    WITH with_siblings AS (
        SELECT * FROM criteria QUALIFY count(*) OVER (PARTITION BY parent_path) > 1
    ), steps AS (
        SELECT step.tree, step.parent_path, step.criterion, leaf.criterion AS leaf_name,
               count(*) OVER (PARTITION BY step.tree) AS n_steps
        FROM with_siblings step
        JOIN criteria leaf ON starts_with(leaf.node_path || '/', step.node_path || '/')
        WHERE leaf.node_path NOT IN (SELECT parent_path FROM criteria)
    ), covered AS (
        SELECT * FROM ({LOCAL_WEIGHTS}) JOIN steps USING (parent_path, criterion)
        QUALIFY count(*) OVER (PARTITION BY profile_id, tree) = n_steps
    )
    SELECT profile_id, tree, leaf_name AS criterion, product(weight) AS weight
    FROM covered GROUP BY profile_id, tree, leaf_name
"""

_PROFILE_WEIGHTS = f"""
    SELECT profile_id, tree, {_expand_per_criterion("max(weight) FILTER (criterion = '{c}') AS {c}_weight")}
    FROM ({LEAF_WEIGHTS}) GROUP BY ALL
"""

_PROFILE_SCORE = _expand_per_criterion("coalesce({c}_weight * {c}_share, 0)", " + ")
_PROFILE_RANK = (
    "row_number() OVER (PARTITION BY profile_id, tree ORDER BY score DESC, bid_id)"
)

PROFILE_RANKING = f"""
    SELECT profile_id, tree, bid_id, {_PROFILE_SCORE} AS score, {_PROFILE_RANK} AS rank
    FROM (SELECT *, {_expand_per_criterion("{c} / sum({c}) OVER (PARTITION BY profile_id) AS {c}_share")} FROM bids)
    JOIN ({_PROFILE_WEIGHTS}) USING (profile_id)
"""

PROFILE_TOP_FIVE = f"""
    SELECT profile_id, tree, ({_PROFILE_RANK})::INT AS rank, bid_id, score
    FROM (SELECT *, {_PROFILE_SCORE} AS score FROM ({_PROFILE_WEIGHTS}), ({SHARES}))
    QUALIFY rank <= 5
"""

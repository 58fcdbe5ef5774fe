"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries define each job's expected output as directly as possible, with one row per vote, ancestor and grain, and
share no code with the jobs. They read the input tables through views of the same names.
"""

RUN_TIME = "TIMESTAMP '2026-01-01 00:00:00'"
SNAPSHOT_TIME = "TIMESTAMP '2025-10-01 00:00:00'"

COUNTERS = "total_votes, positive_votes, negative_votes"

# Input rows need the vote's value and a sign: 1 to add the vote, -1 to subtract it.
COUNTER_AGGS = """coalesce(sum(sign), 0)::BIGINT AS total_votes,
    coalesce(sum(sign) FILTER (value = 1), 0)::BIGINT AS positive_votes,
    coalesce(sum(sign) FILTER (value = -1), 0)::BIGINT AS negative_votes"""

DIMENSIONS = {
    "year": "year(voted_at)::INT",
    "semester": "((month(voted_at) + 5) // 6)::INT",
    "quarter": "quarter(voted_at)::INT",
    "trimester": "((month(voted_at) + 3) // 4)::INT",
    "month": "month(voted_at)::INT",
    "week_of_year": "week(voted_at)::INT",
    "week_of_month": "(1 + (day(voted_at) - isodow(voted_at) + 6) // 7)::INT",
    "day": "day(voted_at)::INT",
    "day_of_week": "isodow(voted_at)::INT",
    "day_period": """CASE WHEN hour(voted_at) < 6 OR hour(voted_at) > 19 THEN 'night'
        WHEN hour(voted_at) < 12 THEN 'morning' ELSE 'afternoon' END""",
    "hour": "hour(voted_at)::INT",
}
BUCKET_KEY = ", ".join(["category_id", *DIMENSIONS])

GRAIN_LABELS = """year semester quarter trimester month week_of_year month+week_of_month month+day day day_of_week
    month+day_of_week month+day_period month+day+day_period day_of_week+day_period month+day_of_week+day_period
    month+hour week_of_year+hour month+day+hour hour""".split()


def query(*parts: str) -> str:
    """Build a query from CTE definitions followed by the final SELECT."""
    *ctes, final_select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + final_select


def select_dimensions(*names: str) -> str:
    """Build a select list of the given time dimensions, derived from ``voted_at``."""
    return ", ".join(f"{DIMENSIONS[name]} AS {name}" for name in names)


def round_to_two_decimals(hundredths: str, divisor: str, precision: int = 5) -> str:
    """Build ``hundredths / divisor / 100``, rounded half away from zero; null if undefined or on overflow."""
    magnitude = (
        f"((2 * abs({hundredths}) + abs({divisor})) // nullif(2 * abs({divisor}), 0))"
    )
    return f"TRY_CAST((sign({hundredths}) * sign({divisor}) * {magnitude})::DECIMAL(30, 0) * 0.01 AS DECIMAL({precision}, 2))"


def score(precision: int = 5) -> str:
    """Build the score expression over the vote counters; null when the total is 0."""
    return round_to_two_decimals(
        "10000 * (positive_votes - negative_votes)", "total_votes", precision
    )


def score_or_zero(precision: int = 5) -> str:
    """Build the score expression over the vote counters; 0 unless the total is positive."""
    return f"(CASE WHEN total_votes > 0 THEN {score(precision)} ELSE 0 END)::DECIMAL({precision}, 2)"


BUCKET_MEASURES = f"{COUNTERS}, {score()} AS score"
OVERALL_MEASURES = f"{COUNTERS}, {score_or_zero()} AS score"


def closure(cte_name: str = "closure", categories: str = "categories") -> str:
    """Build a recursive CTE that pairs each category with itself and each of its ancestors."""
    return f"""{cte_name} (category_id, ancestor_id, depth, next_id, visited) AS (
    SELECT id, id, 0, parent_id, [id] FROM {categories}
    UNION ALL
    SELECT walk.category_id, parent.id, depth + 1, parent.parent_id, list_append(visited, parent.id)
    FROM {cte_name} walk JOIN {categories} parent ON parent.id = walk.next_id
    WHERE NOT list_contains(visited, parent.id))"""


def reach(rows: str, images: str = "images", closure_table: str = "closure") -> str:
    """Fan out each of ``rows`` to its image's category and all of that category's ancestors, as ``category_id``."""
    return f"""(SELECT r.*, a.ancestor_id AS category_id, a.next_id IS NULL AS is_root
    FROM {rows} r JOIN {images} i ON i.id = r.image_id JOIN {closure_table} a ON a.category_id = i.category_id)"""


def expand_grains(rows: str) -> str:
    """Explode each of ``rows`` into one row per grain, populating only that grain's dimensions."""
    dimension_columns = ",\n".join(
        f"CASE WHEN list_contains(string_split('year+' || grain, '+'), '{name}') THEN {expr} END AS {name}"
        for name, expr in DIMENSIONS.items()
    )
    return f"(SELECT *, {dimension_columns} FROM (SELECT *, unnest({GRAIN_LABELS}) AS grain FROM {rows}))"


def aggregate_counters(rows: str, group_key: str, extra_aggs: str = "") -> str:
    """Group ``rows`` by ``group_key`` and compute the vote counters and any ``extra_aggs``."""
    return f"(SELECT {group_key}, {COUNTER_AGGS}{', ' + extra_aggs if extra_aggs else ''} FROM {rows} GROUP BY ALL)"


CLOSURE_CTE = closure()
STORED_VOTES_CTE = "stored AS (SELECT *, 1 AS sign FROM votes)"
CHANGE_LOG_CTE = "logged AS (SELECT DISTINCT *, CASE op WHEN 'INSERT' THEN 1 ELSE -1 END AS sign FROM vote_changes)"
EVENTS_CTE = f"{STORED_VOTES_CTE},\n{CHANGE_LOG_CTE},\nevents_so_far AS (FROM stored UNION ALL BY NAME FROM logged)"


def image_scores(cte_name: str = "image_scores", rows: str = "stored") -> str:
    """Build a CTE with the measures of each image in ``rows``."""
    return f"{cte_name} AS (SELECT image_id, {OVERALL_MEASURES} FROM {aggregate_counters(rows, 'image_id')})"


IMAGE_SCORES_CTE = f"{STORED_VOTES_CTE},\n{image_scores()}"

TAG_STATISTICS = f"""count(*) AS image_count,
    coalesce(sum(total_votes), 0)::BIGINT AS total_votes,
    coalesce(sum(positive_votes), 0)::BIGINT AS positive_votes,
    coalesce(sum(negative_votes), 0)::BIGINT AS negative_votes,
    coalesce({round_to_two_decimals("sum(score * 100)::BIGINT", "count(score)")}, 0)::DECIMAL(5, 2) AS avg_score"""


def join_tagged_images(scores_table: str = "image_scores") -> str:
    """Inner join the tag links to their tags and images, and left join the image measures."""
    return f"""(SELECT l.tag_id, t.name AS tag_name, l.image_id, i.title, s.* EXCLUDE (image_id)
    FROM image_tags l JOIN tags t ON t.id = l.tag_id JOIN images i ON i.id = l.image_id
    LEFT JOIN {scores_table} s ON s.image_id = l.image_id)"""


# Replay the commands for each (image_id, user_id) in order, tracking the live vote before and after each command.
REPLAY_CTE = """commands AS (
    SELECT *, row_number() OVER (PARTITION BY image_id, user_id ORDER BY seq) AS step,
        coalesce(op = 'INSERT' AND value IN (1, -1)
            AND image_id IN (SELECT id FROM images) AND user_id IN (SELECT id FROM users), false) AS casts
    FROM (SELECT DISTINCT * FROM vote_commands WHERE image_id IS NOT NULL AND user_id IS NOT NULL)),
replay AS (
    SELECT image_id, user_id, 0::BIGINT AS step, NULL::BIGINT AS seq, vote AS was, vote
    FROM (SELECT DISTINCT image_id, user_id FROM commands)
    FULL JOIN (SELECT image_id, user_id, {'value': value, 'voted_at': voted_at, 'seq': NULL::BIGINT} AS vote FROM votes)
    USING (image_id, user_id)
    UNION ALL
    SELECT c.image_id, c.user_id, c.step, c.seq, r.vote,
        CASE WHEN c.op = 'DELETE' THEN NULL
            WHEN c.casts AND r.vote IS NULL
            THEN {'value': c.value, 'voted_at': coalesce(c.voted_at, c.received_at), 'seq': c.seq}
            ELSE r.vote END
    FROM replay r JOIN commands c ON c.image_id = r.image_id AND c.user_id = r.user_id AND c.step = r.step + 1),
final_votes AS (
    SELECT image_id, user_id, vote.value, vote.voted_at, vote.seq, 1 AS sign
    FROM (FROM replay QUALIFY step = max(step) OVER (PARTITION BY image_id, user_id)) WHERE vote IS NOT NULL)"""


def image_and_category_metrics_query(rows: str, extra_columns: str = "") -> str:
    """Build a query for the measures of ``rows`` per image and per category subtree."""
    return f"""SELECT 'image' AS level, image_id AS id, {OVERALL_MEASURES}{extra_columns} FROM {aggregate_counters(rows, "image_id")}
    UNION ALL SELECT 'category', category_id, {OVERALL_MEASURES}{extra_columns} FROM {aggregate_counters(reach(rows), "category_id")}"""


def grain_query(grain: str, where: str = "true") -> str:
    """Build a query for the measures of the stored votes at the given grain."""
    group_key = "category_id, " + select_dimensions(
        *dict.fromkeys(["year", *grain.split("+")])
    )
    return query(
        CLOSURE_CTE,
        STORED_VOTES_CTE,
        f"SELECT *, {score()} AS score FROM {aggregate_counters(reach('stored'), group_key)} WHERE {where}",
    )

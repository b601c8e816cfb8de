"""SQL fragments shared by the statements that describe the jobs' results."""


def number_text(col: str) -> str:
    """SQL rendering of a whole-number double as document text: ``12.0``, and
    mantissa-exponent form from 10^7 up (``1.0000007E7``); ``0`` for null."""
    d = f"CAST(CAST(abs({col}) AS BIGINT) AS VARCHAR)"
    sci = (
        f"(CASE WHEN {col} < 0 THEN '-' ELSE '' END) || substr({d}, 1, 1) || '.' || "
        f"coalesce(nullif(rtrim(substr({d}, 2), '0'), ''), '0') || 'E' || CAST(length({d}) - 1 AS VARCHAR)"
    )
    return (
        f"(CASE WHEN {col} IS NULL THEN '0' "
        f"WHEN abs({col}) >= 1e7 AND {col} = floor({col}) THEN {sci} "
        f"ELSE CAST({col} AS VARCHAR) END)"
    )


def tokens(col: str) -> str:
    return f"regexp_extract_all(lower({col}), '[\\p{{L}}\\p{{N}}]+')"


RESTAURANT_COLUMNS = (
    "id_ta, name, city, cuisine_style, ranking, rating, price_range, number_of_reviews, reviews, url_ta"
)
LISTED = "(SELECT r.* FROM restaurants r WHERE r.city IN (SELECT city FROM split_cities))"

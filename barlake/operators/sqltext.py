"""Small helpers for writing the reference SQL texts (DuckDB dialect)."""


def round_half_up(expr: str, places: int) -> str:
    """Round the decimal text of a double half away from zero, as Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


def trend_signal(short: str = "ma_7", long: str = "ma_30") -> str:
    return (
        f"CASE WHEN {short} > {long} THEN 'BULLISH' "
        f"WHEN {short} < {long} THEN 'BEARISH' ELSE 'NEUTRAL' END"
    )

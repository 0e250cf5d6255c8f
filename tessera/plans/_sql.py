"""SQL fragments shared by the statements that restate jobs for DuckDB."""


def exact_round_avg(c: str, digits: int, scale: int = 6) -> str:
    """Mean of `c` (values read at `scale` decimals) rounded half to even to
    `digits` places, with integer arithmetic only."""
    s = f"SUM(CAST(round({c} * 1e{scale}) AS HUGEINT))"
    d = f"(COUNT({c}) * CAST(1e{scale - digits} AS HUGEINT))"
    return _half_even(s, d, digits)


def exact_pct_change(new: str, base: str, digits: int = 2, scale: int = 6) -> str:
    """(new - base) / base * 100 rounded half to even, integers only; null when base is 0."""
    n = f"CAST(round({new} * 1e{scale}) AS HUGEINT)"
    b = f"CAST(round({base} * 1e{scale}) AS HUGEINT)"
    num = f"(({n} - {b}) * CAST(1e{digits + 2} AS HUGEINT))"
    return f"CASE WHEN {b} = 0 THEN NULL ELSE {_half_even(num, b, digits)} END"


def _half_even(num: str, den: str, digits: int) -> str:
    sign = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -1 ELSE 1 END)"
    an, ad = f"abs({num})", f"abs({den})"
    q = f"({an} // {ad})"
    r = f"({an} - {q} * {ad})"
    adj = f"(CASE WHEN 2 * {r} > {ad} THEN 1 WHEN 2 * {r} = {ad} THEN {q} % 2 ELSE 0 END)"
    return f"CAST({sign} * ({q} + {adj}) AS DOUBLE) / 1e{digits}"

"""DuckDB SQL fragments that restate the column rules independently of Spark.

The jobs' reference SQL constants are built from these fragments; tests run
that SQL in DuckDB over the same Parquet tables and compare with the Spark
result. The list and crew rules are restated with regular expressions rather
than a JSON parser, so the two engines reach the answer by different routes.
"""

from __future__ import annotations


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_NAME_VALUE = r"""['"]name['"]\s*:\s*("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|None|null)"""
_JOB_DIRECTOR = r"""['"]job['"]\s*:\s*['"]Director['"]"""
_OBJECT = r"\{[^{}]*\}"


def _decode(x: str) -> str:
    return (
        f"CASE WHEN {x} IN ('None', 'null') THEN NULL "
        f"WHEN {x} LIKE '\"%' THEN json_extract_string({x}, '$') "
        f"ELSE substr({x}, 2, length({x}) - 2) END"
    )


def _parses(c: str) -> str:
    return f"(ltrim({c}) LIKE '[%' AND rtrim({c}) LIKE '%]')"


def object_names(c: str) -> str:
    names = f"list_transform(regexp_extract_all({c}, {_lit(_NAME_VALUE)}, 1), lambda x: {_decode('x')})"
    return f"(CASE WHEN {c} IS NOT NULL AND {_parses(c)} THEN list_filter({names}, lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END)"


def comma_items(c: str) -> str:
    return f"list_filter(list_transform(string_split({c}, ','), lambda x: trim(x)), lambda x: x <> '')"


def list_names(c: str) -> str:
    return (
        f"(CASE WHEN {c} IS NULL THEN []::VARCHAR[] WHEN ltrim({c}) LIKE '[%' THEN {object_names(c)} "
        f"ELSE {comma_items(c)} END)"
    )


def first_or_unknown(arr: str) -> str:
    return f"coalesce({arr}[1], 'Unknown')"


def director(crew: str) -> str:
    objs = f"list_filter(regexp_extract_all({crew}, {_lit(_OBJECT)}), lambda o: regexp_matches(o, {_lit(_JOB_DIRECTOR)}))"
    name = f"regexp_extract({objs}[1], {_lit(_NAME_VALUE)}, 1)"
    return f"(CASE WHEN {crew} IS NOT NULL AND {_parses(crew)} THEN {_decode(name)} END)"


def director_or_unknown(crew: str) -> str:
    return f"coalesce({director(crew)}, 'Unknown')"


def valid_date(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime({c}, '%Y-%m-%d')::DATE END)"


def year(c: str) -> str:
    return f"CAST(year({valid_date(c)}) AS INTEGER)"


def roi(rev: str = "revenue", bud: str = "budget") -> str:
    return f"(CASE WHEN {bud} > 0 THEN ({rev} - {bud}) / {bud}::DOUBLE WHEN {bud} IS NOT NULL THEN 0.0 END)"


def plain_number(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9.]*[0-9][0-9.]*\\s*$') THEN TRY_CAST({c} AS DOUBLE) END)"


def title_key(c: str) -> str:
    return f"lower(trim(regexp_replace({c}, '\\s*\\([0-9]{{4}}\\)\\s*$', '')))"


def simplified_title(c: str) -> str:
    no_year = f"regexp_replace({c}, '\\([0-9]{{4}}\\)', '', 'g')"
    letters = f"regexp_replace({no_year}, '[^\\p{{L}}\\p{{N}}\\s]', '', 'g')"
    return f"lower(trim(regexp_replace({letters}, '\\s+', ' ', 'g')))"


def md5_mod(c: str, m: int) -> str:
    """int(md5(c), 16) % m via four 32-bit chunks, as in the Spark expression."""
    step = (1 << 32) % m
    acc = "0::BIGINT"
    for i in range(4):
        chunk = f"('0x' || substr(md5({c}), {1 + 8 * i}, 8))::BIGINT"
        acc = f"((({acc}) * {step}) % {m} + {chunk} % {m}) % {m}"
    return acc

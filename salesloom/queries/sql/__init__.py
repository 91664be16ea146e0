"""Reference implementations of the queries in plain DuckDB SQL.

These statements favour clarity over performance and share no code with the Spark jobs, so they
provide an independent check. ``NAME.sql`` reads the stored tables as views. It may reference other
statements by declaring them on its first line as ``-- uses: one, another``, where
``one as other`` substitutes one statement for another. It may call a macro from
``MACROS`` as ``@name(argument; argument)``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SPACE = r"[\t-\r\x{{85}}\pZ]+"

MACROS = {
    "strip": f"regexp_replace({{0}}, '^{_SPACE}|{_SPACE}$', '', 'g')",
    # DuckDB converts case per character, so the sharp s and final sigma need special handling.
    "upper": "upper(replace({0}, 'ß', 'ss'))",
    "title": (
        "array_to_string([upper(run[1]) || lower(regexp_replace(run[2:], 'Σ$', 'ς'))"
        r" FOR run IN regexp_extract_all({0}, '\pL+|\PL+')], '')"
    ),
    "date": (
        r"if(regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d') AND {0} >= '0001',"
        " try_cast({0} AS DATE), NULL)"
    ),
    "week": "date_trunc('week', {0})::DATE",
    "month": "date_trunc('month', {0})::DATE",
    "number": r"if(regexp_full_match({0}, '-?\d{{1,13}}(\.\d\d?)?'), {0}, NULL)::DECIMAL(18, 2)",
    "number_or_zero": "if(coalesce({0}, '-') = '-', 0, @number({0}))::DECIMAL(18, 2)",
    # Divide two integers, rounding half to even.
    "half_even": (
        "(sign({0}) * sign({1}) * ((2 * abs({0}) + abs({1})) // (2 * abs({1}))"
        " - (2 * abs({0}) % (4 * abs({1})) = abs({1}))::INTEGER))"
    ),
    "round": "(round({0}, 2) - if(abs({0}) % 0.02 = 0.005, sign({0}) * 0.01, 0))::DECIMAL(18, 2)",
    "sum": "[@round(total) FOR total IN [coalesce(sum({0}), 0)]][1]",
    "percent": (
        "[@half_even(cents[1]; cents[2]) / 100 FOR cents IN"
        " [[({0} * 100)::HUGEINT * 10000, nullif(({1} * 100)::HUGEINT, 0)]]][1]"
    ),
    "quartiles": "quantile_cont({0}::DECIMAL(30, 12), [0.25, 0.5, 0.75])",
    "below": "len([edge FOR edge IN {0} IF edge < {1}])::INTEGER",
    "scaled": (
        "coalesce(({0} - min({0}) OVER ()) / nullif(max({0}) OVER () - min({0}) OVER (), 0), 0)"
    ),
    "lighten": (
        "'#' || array_to_string([printf('%02x', least(255, ('0x' || {0}[i:i + 1])::INTEGER + {1}))"
        " FOR i IN [2, 4, 6]], '')"
    ),
}

_MACRO_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")
_USES_DIRECTIVE = "-- uses:"


def names() -> set[str]:
    """Return the names of all SQL statements, including shared helpers."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def build_statement(name: str) -> str:
    """Build an executable statement with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return _expand_macros(f"WITH {cte_definitions}\nSELECT * FROM {name}")


def _collect_ctes(reference: str, ctes: dict[str, str]) -> None:
    name, _, alias = reference.partition(" as ")
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    if first_line.startswith(_USES_DIRECTIVE):
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            _collect_ctes(dependency.strip(), ctes)
    ctes.setdefault(alias or name, sql)


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match[str]) -> str:
        return _expand_macros(
            MACROS[match[1]].format(*map(str.strip, match[2].split(";")))
        )

    return _MACRO_PATTERN.sub(expand_match, sql)

"""SQL statements for the jobs, written for DuckDB over the source tables.

Each ``sql/<job>.sql`` file states, as plain SQL over the raw tables
(registered as views under their table names), what the job of that name
returns. The files are a second, independent formulation of each job and the
tests compare the two. ``SK(expr)`` in a file stands for the 64-bit surrogate
of ``expr`` (first 16 hex digits of its MD5, as a signed bigint), which is what
``settleflow.functions.keys.surrogate_key`` computes for a single-part key.
"""

from __future__ import annotations

from importlib import resources

_SK = ("((('0x' || substr(md5(CAST({e} AS VARCHAR)), 1, 16))::UBIGINT::HUGEINT"
       " - CASE WHEN ('0x' || substr(md5(CAST({e} AS VARCHAR)), 1, 16))::UBIGINT"
       " >= 9223372036854775808::UBIGINT THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT)")


def _expand_surrogates(text: str) -> str:
    out, i = [], 0
    while True:
        j = text.find("SK(", i)
        if j < 0:
            out.append(text[i:])
            return "".join(out)
        out.append(text[i:j])
        depth, k = 1, j + 3
        while depth:
            depth += {"(": 1, ")": -1}.get(text[k], 0)
            k += 1
        out.append(_SK.format(e=_expand_surrogates(text[j + 3:k - 1])))
        i = k


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def job_sql(job: str) -> str:
    """The DuckDB query stating what ``job`` returns."""
    text = resources.files(__package__).joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")
    return _expand_surrogates(text)

"""Output schemas are declared and enforced, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import _parse_datatype_string


class SchemaMismatch(ValueError):
    """A job produced columns or types other than the ones it declares."""


def declared(df: DataFrame, spec: str) -> DataFrame:
    """Select the declared columns in order and fail unless the types match.

    ``spec`` is "name type, name type, ...".  Nothing is cast: a type that
    differs from the declaration is a defect in the job, not in the data.
    """
    names, types = [], []
    depth, cur, parts = 0, "", []
    for ch in spec:
        if ch == "<" or ch == "(":
            depth += 1
        elif ch == ">" or ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    for part in parts:
        name, typ = part.strip().split(" ", 1)
        names.append(name)
        types.append(_parse_datatype_string(typ.strip()))
    out = df.select(*names)
    actual = {f.name: f.dataType for f in out.schema.fields}
    bad = [
        f"{n}: declared {t.simpleString()}, produced {actual[n].simpleString()}"
        for n, t in zip(names, types)
        if actual[n].simpleString() != t.simpleString()
    ]
    if bad:
        raise SchemaMismatch("; ".join(bad))
    return out

"""Citation names ('Surname, I.') built from free-text personal names.

The rule is expressed as one Spark SQL expression over arrays, so it runs
inside whole-stage code generation and can be used both on exploded rows
and inside higher-order functions over a record's contributor list.
"""

from __future__ import annotations

# Surname particles, compared ignoring case: a name's surname runs from the
# first of these to the end.
SURNAME_PARTICLES = ("van", "von", "der", "den", "de", "del", "da", "di",
                     "la", "le", "du", "ter", "ten")


def citation_name_sql(name: str) -> str:
    """SQL for the citation name of the string expression ``name``.

    Tokens are the runs of non-white-space characters.  With a particle at
    1-based position ``p`` the surname is tokens ``p..n``; initials come
    from the tokens before it (two when there are at least three, else one),
    and a leading particle supplies its own initial.  Without a particle
    the surname is the last token and initials come from the first two
    tokens when there are three or more, else from the first.  Null or blank
    names give null.
    """
    particles = ", ".join(f"'{p}'" for p in SURNAME_PARTICLES)
    return f"""element_at(transform(array(filter(split({name}, '\\\\s+'), tk -> tk != '')), toks ->
        element_at(transform(array(array_position(transform(toks, tp -> lower(tp) IN ({particles})), true)), p ->
            CASE WHEN toks IS NULL OR size(toks) = 0 THEN NULL ELSE concat(
                CASE WHEN p > 0 THEN array_join(slice(toks, p, size(toks) - p + 1), ' ')
                     ELSE element_at(toks, -1) END,
                ', ',
                array_join(transform(
                    CASE WHEN p = 1 THEN slice(toks, 1, 1)
                         WHEN p > 1 AND p - 1 >= 3 THEN slice(toks, 1, 2)
                         WHEN p > 1 THEN slice(toks, 1, 1)
                         WHEN size(toks) >= 3 THEN slice(toks, 1, 2)
                         ELSE slice(toks, 1, 1) END,
                    ti -> concat(substring(ti, 1, 1), '.')), ''))
            END), 1)), 1)"""

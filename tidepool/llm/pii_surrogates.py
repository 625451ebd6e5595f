"""Replacement of personal data and secrets by consistent surrogates.

Every detected entity gets a surrogate drawn from a keyed hash of its value, so
the same entity reads the same in all documents and cannot be found without the
key.  Surrogates keep type and format: letters stay letters of the same case,
digits stay digits, an IP address stays valid and a card number keeps a valid
check digit.  People named after a title get a first name of the gender that the
title tells, in the script of the name; first names and surnames are replaced
apart, so a full name and a later mention by surname stay together.  Later
mentions in the same document are found without a title as well.

Surrogates are checked against each other and against all real entities.  Where
two would be the same, all but the first are drawn again, so different entities
stay different.

Null texts stay null, texts without entities are returned as they are, and no
row is dropped.  Repeated rows and ids are handled as separate documents.  Only
the id and text columns are read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidepool.session import materialize

MAX_DRAWS = 50

# Capitalised words that often follow a name or begin a sentence; they do not continue a name.
COMMON = ("The|This|That|These|An|And|But|Or|If|In|On|At|By|To|For|From|With|As|It|Its|Is|Was|Has|He|She|His|Her|They|We|You|My|I|When|"
          "Who|What|Der|Die|Das|Ein|Eine|Er|Sie|Es|Und|Im|Am|Le|La|Les|Il|Elle|Un|Une|Et|En|El|Los|Las|Y|В|Во|На|И|Он|Она|Они|Это|Не|Но|По")
# A name word ends before a possessive 's.
_WORD = r"\p{Lu}(?=\p{L}|['’-]\p{L})\p{L}*+(?:['’-](?!s(?!\p{L}))\p{L}++)*+"
_LEAD = r"(?:(?:van|von|de|der|den|del|della|di|da|dos|du|la|le|bin|ibn|al|el|ter|ten|zu) |\p{Lu}\.[ -]?){0,8}"
_PERSON = rf"{_LEAD}{_WORD}(?: {_LEAD}(?!(?:{COMMON})(?!\p{{L}})){_WORD})*+"
TITLES = {
    "man": r"(?:Mr\.?|Herr|Monsieur|Señor|Sr\.|г-н)",
    "woman": r"(?:Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Señora|Sra\.|г-жа)",
    "anyone": r"(?:Dr\.?|Prof\.?)",
}
_TITLE = rf"(?:{'|'.join(TITLES.values())}) "
_SECRET_LABEL = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}"
# A quoted secret goes to its closing quote, any other to the next blank or quote.
_SECRET = r"""(?:"(?:[^"\\\r\n]|\\.){6,}+(?="|\z)|'(?:[^'\\\r\n]|\\.){6,}+(?='|\z)|["']?[^\s"']{6,}+)"""
# The first pattern that fits an entity names its type.  A labelled secret keeps its label, a key its prefix.
PATTERNS = {
    "email": r"[\p{L}\d._%+-]{1,64}@[\p{L}\d-]{1,63}(?:\.[\p{L}\d-]{1,63})+",
    "secret": _SECRET_LABEL + _SECRET,
    "key": r"\bAKIA[A-Z0-9]{12,}+",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "number": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
} | {kind: rf"(?<!\p{{L}}){title} (?:{_TITLE}){{0,3}}(?!{_TITLE}){_PERSON}" for kind, title in TITLES.items()}
ENTITY = "|".join(f"(?:{p})" for p in PATTERNS.values())
TITLED = "|".join(PATTERNS[kind] for kind in TITLES)
LABEL = rf"^({_SECRET_LABEL}[\"']?|AKIA|(?:{_TITLE})+)"
INITIALS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝŁŚŠŽŻČ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ")

# Syllables for invented names, in the two scripts that the titles cover.
LATIN = ("ba", "be", "bo", "da", "de", "do", "fa", "fe", "ga", "go", "ha", "he", "ja", "jo", "ka", "ke", "la", "le", "li", "lo", "ma",
         "me", "mi", "na", "ne", "no", "ra", "re", "ri", "sa", "se", "va")
CYRILLIC = ("ба", "бо", "ва", "ве", "га", "да", "де", "до", "жа", "за", "зо", "ка", "ко", "ла", "ле", "ли", "ло", "ма", "ми", "на", "не",
            "но", "па", "ра", "ре", "ри", "ро", "са", "се", "та", "то", "фе")
ENDINGS = {"man": ("nus", "н"), "woman": ("lina", "на"), "anyone": ("ris", "ль"), "surname": ("mer", "ский")}


def _byte(place: str) -> str:
    """SQL for the number 0-65535 at a place of the drawn digest ``noise``."""
    return f"CAST(conv(substr(noise, 1 + 4 * (({place}) % 63), 4), 16, 10) AS INT)"


def _same_format() -> str:
    """SQL: every letter and digit replaced by another of its kind; a number does not begin with 0."""
    return f"""array_join(transform(split(value, ''), (c, i) -> CASE
        WHEN c RLIKE '[0-9]' AND (i = 0 OR substr(value, i, 1) NOT RLIKE '[0-9]') THEN CAST(1 + {_byte('i')} % 9 AS STRING)
        WHEN c RLIKE '[0-9]' THEN CAST({_byte('i')} % 10 AS STRING)
        WHEN c RLIKE '\\\\p{{IsCyrillic}}' THEN substr('абвгдежзиклмнопрстуфхцчшэюя', 1 + {_byte('i')} % 27, 1)
        WHEN c RLIKE '\\\\p{{L}}' THEN substr('abcdefghijklmnopqrstuvwxyz', 1 + {_byte('i')} % 26, 1)
        ELSE c END), '')"""


def _card() -> str:
    """SQL: a number of the same format whose last digit passes the Luhn check."""
    digits = "reverse(regexp_replace(substr(same, 1, length(same) - 1), '[^0-9]', ''))"
    total = (f"aggregate(transform(split({digits}, ''), (c, i) -> CASE WHEN c = '' THEN 0 WHEN i % 2 = 1 THEN CAST(c AS INT) "
             "WHEN CAST(c AS INT) > 4 THEN 2 * CAST(c AS INT) - 9 ELSE 2 * CAST(c AS INT) END), 0, (a, x) -> a + x)")
    return f"concat(substr(same, 1, length(same) - 1), CAST((10 - {total} % 10) % 10 AS STRING))"


def _name(kind: str) -> str:
    """SQL: an invented name in the value's script, with the ending of its kind."""
    scripts = []
    for syllables, ending in zip((LATIN, CYRILLIC), ENDINGS[kind]):
        choices = f"array({', '.join(repr(s) for s in syllables)})"
        scripts.append("concat(" + ", ".join(f"{choices}[{_byte(str(i))} % 32]" for i in range(4)) + f", '{ending}')")
    return f"CASE WHEN value RLIKE '\\\\p{{IsCyrillic}}' THEN {scripts[1]} ELSE {scripts[0]} END"


def draw_surrogates(entities: DataFrame, key: str, draw: int) -> DataFrame:
    """Add ``surrogate`` to entities (kind, value) for one draw."""
    seed = F.concat_ws("\x1f", F.lit(key), F.lit(str(draw)), "kind", "value")
    octet = f"""array_join(transform(split(value, '[.]'), (o, i) -> CAST(CASE length(o)
        WHEN 1 THEN 1 + {_byte('i')} % 9 WHEN 2 THEN 10 + {_byte('i')} % 90 ELSE 100 + {_byte('i')} % 155 END AS STRING)), '.')"""
    names = " ".join(f"WHEN '{kind}' THEN {_name(kind)}" for kind in ENDINGS)
    # Written first, so that the digest is taken once and not for every character.
    noisy = materialize(entities.withColumn("noise", F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit("+")), 512))), "noise")
    return (noisy.withColumn("same", F.expr(_same_format()))
            .withColumn("surrogate", F.expr(f"CASE kind WHEN 'address' THEN {octet} WHEN 'card' THEN {_card()} {names} ELSE same END"))
            .select("kind", "value", "surrogate"))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A different surrogate for every entity (kind, value), none of them a real entity."""
    real = entities.select(F.col("value").alias("surrogate")).distinct()
    done, pending = None, entities
    for draw in range(MAX_DRAWS):
        drawn = materialize(draw_surrogates(pending, key, draw), "surrogates")
        first = drawn.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("first"))
        free = first.join(real, "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        kept = free.select("first.kind", "first.value", "surrogate")
        done = kept if done is None else done.unionByName(kept)
        pending = materialize(drawn.join(kept, ["kind", "value"], "left_anti").select("kind", "value"), "surrogates")
        if pending.isEmpty():
            return done
    raise ValueError(f"no free surrogates after {MAX_DRAWS} draws")


def _other_initials(text: Column, key: str) -> Column:
    """Every initial replaced by the next one in an order that depends on the key."""
    old, new = "", ""
    for letters in INITIALS:
        order = sorted(letters, key=lambda c: hashlib.sha256(f"{key}\x1f{c}".encode()).digest())
        old, new = old + "".join(order), new + "".join(order[1:] + order[:1])
    return F.translate(text, old, new)


def _parts(entity: Column, key: str, names: Column | None = None) -> Column:
    """An entity's replaceable parts (kind, value) and the text before each.

    ``names`` are the parts of the document's titled names; an entity of no
    other type is a later mention of one of them.
    """
    kinds = [F.when(entity.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()]
    if names is not None:
        kinds.append(F.get(F.filter(names, lambda n: F.lower(n["value"]) == F.lower(entity)), F.lit(0))["kind"])
        titled = entity.rlike(f"^(?:{TITLED})$")
    else:
        titled = F.lit(True)
    kind = F.coalesce(*kinds, F.lit("number"))
    label = F.regexp_extract(entity, LABEL, 1)
    rest = F.substring(entity, F.length(label) + 1, F.length(entity))
    words, between = F.regexp_extract_all(rest, F.lit(_WORD), F.lit(0)), F.split(rest, _WORD)
    part = lambda lead, k, value: F.struct(lead.alias("lead"), k.alias("kind"), value.alias("value"))
    # The last word is the surname, those before it are first names.
    name = F.transform(words, lambda w, i: part(
        F.concat(F.when(i == 0, label).otherwise(F.lit("")), _other_initials(F.get(between, i), key)),
        F.when(i == F.size(words) - 1, F.lit("surname")).otherwise(kind), w))
    return F.when(titled, name).otherwise(F.array(part(label, kind, rest)))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, text with surrogates, and the number of replaced entities."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    parsed = materialize(
        texts.where(found).withColumn("row", F.monotonically_increasing_id())
        .withColumn("names", F.array_distinct(F.transform(
            F.flatten(F.transform(F.regexp_extract_all("text", F.lit(TITLED), F.lit(0)), lambda e: _parts(e, key))),
            lambda p: F.struct(p["kind"].alias("kind"), p["value"].alias("value")))))
        .withColumn("names", F.filter("names", lambda n: ~n["value"].rlike(f"^(?:{COMMON})$")))
        .withColumn("pattern", F.when(F.size("names") == 0, F.lit(ENTITY)).otherwise(F.concat(
            F.lit(ENTITY + r"|(?<!\p{L})(?:"), F.array_join(F.transform("names", lambda n: F.concat(n["value"], F.lit("|"), F.upper(n["value"]))), "|"),
            F.lit(r")(?!\p{L})"))))
        .withColumn("literals", F.split("text", F.col("pattern")))
        .withColumn("entities", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
        .withColumn("parts", F.transform("entities", lambda e: _parts(e, key, F.col("names")))).select("row", "id", "literals", "parts"), "entities")
    uses = parsed.select("row", F.posexplode("parts").alias("entity", "parts")).select("row", "entity", F.posexplode("parts").alias("part", "p"))
    uses = uses.select("row", "entity", "part", "p.lead", "p.kind", F.col("p.value").alias("original"), F.lower("p.value").alias("value"))
    surrogates = distinct_surrogates(uses.select("kind", "value").distinct(), key)
    # The original's capitals are put on the surrogate.
    cased = F.expr("""CASE WHEN length(original) > 1 AND original = upper(original) THEN upper(surrogate)
        ELSE array_join(transform(split(surrogate, ''), (c, i) -> IF(substr(original, i + 1, 1) RLIKE '\\\\p{Lu}', upper(c), c)), '') END""")
    replaced = (uses.join(surrogates, ["kind", "value"]).select("row", "entity", "part", F.concat("lead", cased).alias("text"))
                .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("entity", "part", "text"))).alias("new")))
    # The literal before an entity goes in front of its first part.
    body = F.transform("new", lambda n: F.concat(F.when(n["part"] == 0, F.get(F.col("literals"), n["entity"])).otherwise(F.lit("")), n["text"]))
    done = parsed.join(replaced, "row").select(
        "id", F.concat(F.array_join(body, ""), F.element_at("literals", -1)).alias("text"), F.size("parts").alias("replaced"))
    return texts.where(~found).withColumn("replaced", F.lit(0)).unionByName(done).select(
        F.col("id").alias(id_col), F.col("text").alias(text_col), "replaced")


def surrogate_texts_job(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with surrogates for personal data and secrets.

    Whoever must keep the mapping secret passes a secret ``key``.
    """
    return replace_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), key)

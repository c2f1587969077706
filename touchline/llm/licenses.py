"""Licence detection with ordered signature rules.

A few hundred regular expressions describe how texts name and grant licences. They run only
on the words around a keyword, and only those rules whose keyword it is, so ordinary text
costs one search for the keywords. Where detections overlap, one whose words all lie within
an earlier-ranked, no shorter detection is dropped: "GNU Lesser General Public License" isn't
also a GPL. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases whose every occurrence counts, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licences in order of priority: label and how its name reads in lower-case words.
NAMES = {
    "agpl-3.0": "(gnu )?affero general public licen[cs]e( agpl)?( ?v(ersion)?)? ?3( 0)?|(gnu )?agpl( ?v(ersion)?)? ?3( 0)?",
    "agpl": "(gnu )?affero general public licen[cs]e|(gnu )?agpl(v?[0-9])?",
    "lgpl-2.1": "(gnu )?lesser general public licen[cs]e( lgpl)?( ?v(ersion)?)? ?2 1|(gnu )?lgpl( ?v(ersion)?)? ?2 1",
    "lgpl-3.0": "(gnu )?lesser general public licen[cs]e( lgpl)?( ?v(ersion)?)? ?3( 0)?|(gnu )?lgpl( ?v(ersion)?)? ?3( 0)?",
    "lgpl": "(gnu )?(lesser|library) general public licen[cs]e|(gnu )?lgpl(v?[0-9])?",
    "gpl-2.0": "(gnu )?general public licen[cs]e( gpl)?( ?v(ersion)?)? ?2( 0)?|(gnu )?gpl( ?v(ersion)?)? ?2( 0)?",
    "gpl-3.0": "(gnu )?general public licen[cs]e( gpl)?( ?v(ersion)?)? ?3( 0)?|(gnu )?gpl( ?v(ersion)?)? ?3( 0)?",
    "gpl": "(gnu )?general public licen[cs]e|(gnu )?gpl(v?[0-9])?",
    "gfdl": "(gnu )?free documentation licen[cs]e|gfdl",
    "apache-2.0": "apache( software)?( licen[cs]e)?( ?v(ersion)?)? ?2( 0)?",
    "apache-1.1": "apache( software)?( licen[cs]e)?( ?v(ersion)?)? ?1 1",
    "apache": "apache( software)?( licen[cs]e)?",
    "mit-0": "mit no attribution( licen[cs]e)?|mit 0",
    "mit": "(mit|expat|x11)( x11)?( licen[cs]e)?",
    "bsd-4-clause": "(4|four) clause bsd( licen[cs]e)?|bsd 4 clause( licen[cs]e)?|original bsd licen[cs]e",
    "bsd-3-clause": "(3|three) clause bsd( licen[cs]e)?|bsd 3 clause( licen[cs]e)?|(new|modified|revised) bsd licen[cs]e",
    "bsd-2-clause": "(2|two) clause bsd( licen[cs]e)?|bsd 2 clause( licen[cs]e)?|simplified bsd licen[cs]e",
    "0bsd": "zero clause bsd( licen[cs]e)?|0bsd",
    "bsd": "bsd( style)?( licen[cs]e)?",
    "mpl-2.0": "mozilla public licen[cs]e( ?v(ersion)?)? ?2( 0)?|mpl( ?v(ersion)?)? ?2( 0)?",
    "mpl": "mozilla public licen[cs]e|mpl",
    "epl-2.0": "eclipse public licen[cs]e( ?v(ersion)?)? ?2( 0)?|epl( ?v(ersion)?)? ?2( 0)?",
    "epl": "eclipse public licen[cs]e|epl",
    "eupl": "european union public licen[cs]e|eupl",
    "cddl": "common development and distribution licen[cs]e|cddl",
    "cpl": "common public licen[cs]e",
    "artistic-2.0": "artistic licen[cs]e( ?v(ersion)?)? ?2( 0)?",
    "artistic": "(perl )?artistic licen[cs]e",
    "isc": "isc( licen[cs]e)?",
    "zlib": "zlib( libpng)?( licen[cs]e)?",
    "bsl-1.0": "boost software licen[cs]e( ?v(ersion)?)?( 1 0)?",
    "busl-1.1": "business source licen[cs]e( ?v(ersion)?)?( 1 1)?",
    "sspl": "server side public licen[cs]e|sspl",
    "unlicense": "unlicen[cs]e",
    "wtfpl": "wtfpl|do what the fuck you want to public licen[cs]e",
    "python-2.0": "python( software foundation)? licen[cs]e|psf licen[cs]e",
    "ofl-1.1": "(sil )?open font licen[cs]e( ?v(ersion)?)?( 1 1)?",
    "odbl": "open (data commons open )?database licen[cs]e|odbl",
    "cc0": "(creative commons|cc) ?(zero|0)( 1 0)?( universal)?",
    "cc-by-nc-nd": "(creative commons|cc) (by nc nd|attribution non ?commercial no ?derivs?(atives)?)( [1-4] [05])?",
    "cc-by-nc-sa": "(creative commons|cc) (by nc sa|attribution non ?commercial share ?alike)( [1-4] [05])?",
    "cc-by-nc": "(creative commons|cc) (by nc|attribution non ?commercial)( [1-4] [05])?",
    "cc-by-nd": "(creative commons|cc) (by nd|attribution no ?derivs?(atives)?)( [1-4] [05])?",
    "cc-by-sa": "(creative commons|cc) (by sa|attribution share ?alike)( [1-4] [05])?",
    "cc-by": "(creative commons|cc) (by|attribution)( [1-4] [05])?",
    "proprietary": "(a )?(commercial|proprietary) licen[cs]e",
}

#: How a licence is granted or named: the keyword, the words around the name, and how sure that is.
FORMS = (
    ("licensed", "licensed (to you )?(under|by) (either )?(of )?(the )?(terms of (the )?)?({0})", 0.95),
    ("released", "released (under|by) (either )?(of )?(the )?(terms of (the )?)?({0})", 0.95),
    ("distributed", "distributed under (either )?(of )?(the )?(terms of (the )?)?({0})", 0.95),
    ("available", "available under (either )?(of )?(the )?(terms of (the )?)?({0})", 0.9),
    ("published", "published under (either )?(of )?(the )?(terms of (the )?)?({0})", 0.9),
    ("spdx", "spdx licen[cs]e identifier ({0})", 1.0),
    ("license", r"({0})(?<=licen[cs]e(.{{0,12}}))", 0.6),
)

#: Between a phrase that grants and the next name of a list: a name, what may follow it, and a joining word.
NAME = "(?:" + "|".join(NAMES.values()).replace("(", "(?:") + ")"
EXTRA = "(?: only| or (?:any )?later(?: version)?)?(?: with (?:[a-z0-9]+ ){1,4}?exception(?: [0-9]){0,2})?"
GRANT = "(?:licensed (?:to you )?(?:under|by)|released (?:under|by)|(?:distributed|available|published) under|spdx licen[cs]e identifier)"
NEXT = rf"^.*?\b({GRANT}) (?:either )?(?:of )?(?:the )?(?:terms of )?(?:the )?{NAME}{EXTRA} (?:and or|and|or|(?=(?:{NAME} )+(?:and|or) )) ?(?:the )?(?={NAME}\b)"

#: Words looked at before and after a keyword.
BEFORE, AFTER = 9, 32
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rules() -> list[tuple[str, str, int, str, float]]:
    """(keyword, pattern, rank, label, confidence) of every rule; the lower rank wins."""
    return [
        (keyword, rf"\b{form.format(name)}\b", rank * len(FORMS) + i, label, sure)
        for rank, (label, name) in enumerate(NAMES.items())
        for i, (keyword, form, sure) in enumerate(FORMS)
    ]


def _each_of_list(near: Column) -> Column:
    """The words, and for each further name of a list of licences the same grant with that name first.

    "licensed under mit or isc" also gives "licensed under isc". What is left out lies before the
    name, so places counted from the end stay.
    """
    shorter = lambda found, _: F.when(F.element_at(found, -1).rlike(NEXT), F.concat(found, F.array(F.regexp_replace(F.element_at(found, -1), NEXT, "$1 ")))).otherwise(found)
    return F.aggregate(F.sequence(F.lit(1), F.lit(AFTER // 2)), F.array(near), shorter)


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand in a row."""
    parts = phrase.split()
    places = F.sequence(F.lit(0), F.size(words) - len(parts))

    def here(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + k) == part)
        return found

    return F.when(F.size(words) >= len(parts), F.filter(places, here)).otherwise(F.array().cast("array<int>"))


def _labelled(starts: Column, label: str) -> Column:
    return F.transform(starts, lambda start: F.struct(start.alias("start"), F.lit(label).alias("label")))


def detect(documents: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licences named in each text.

    One row for each given row: the key, ``n_words``, ``n_base`` (occurrences of the phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, words counted from 0, or
    null), ``base_labels`` and ``labels`` (of the phrases, and of these and all rules left after
    suppression; distinct, sorted, comma-joined), ``score`` (confidence of the surest detection,
    0 without any). Null and empty texts have no words.
    """
    spark = documents.sparkSession
    keywords = sorted({k for k, *_ in rules()} | {"licence"})
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    read = documents.select(F.col(key).alias("key"), lower.alias("lower"))
    read = read.select("key", F.regexp_extract_all("lower", F.lit(f"({WORD})"), 1).alias("words"), F.col("lower").rlike("|".join(keywords)).alias("gate"))

    none = F.array().cast("array<struct<start:int,label:string>>")
    base = F.concat(*[_labelled(_phrase_starts(F.col("words"), phrase), label) for phrase, label in phrases.items()])
    around = F.transform(
        F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).isin(keywords)),
        lambda i: F.struct(
            F.greatest(i - BEFORE, F.lit(0)).alias("from"),
            F.regexp_replace(F.get("words", i), "licence", "license").alias("keyword"),
            F.array_join(F.slice("words", F.greatest(i - BEFORE, F.lit(0)) + 1, F.lit(BEFORE + AFTER + 1)), " ").alias("near"),
        ),
    )
    has_words = F.col("gate") & (F.size("words") > 0)
    found = read.select(
        F.monotonically_increasing_id().alias("row"),
        "key",
        F.size("words").cast("long").alias("n_words"),
        F.when(has_words, base).otherwise(none).alias("base"),
        F.when(has_words, around).alias("around"),
    ).checkpoint()

    table = spark.createDataFrame(rules(), "keyword string, pattern string, rank int, label string, sure double")
    near = found.select("row", F.explode("around").alias("a")).select("row", "a.*")
    # texts repeat their notices, so each distinct notice is held against the rules once
    notices = near.select("keyword", "near").distinct()
    notices = notices.withColumn("grant", F.explode(F.when(F.col("keyword") == "license", F.array("near")).otherwise(_each_of_list(F.col("near")))))
    notices = notices.join(F.broadcast(table), "keyword").where("grant rlike pattern")
    match = F.regexp_substr("grant", F.col("pattern"))
    before = F.size(F.split(F.substring("grant", F.lit(1), F.regexp_instr("grant", F.col("pattern")) - 1), " ")) - 1
    notices = notices.withColumn("at", before + F.size(F.split("near", " ")) - F.size(F.split("grant", " ")))
    notices = notices.select("keyword", "near", "at", (F.size(F.split(match, " "))).alias("length"), "rank", "label", "sure")
    hits = near.join(notices, ["keyword", "near"]).select("row", (F.col("from") + F.col("at")).alias("start"), "length", "rank", "label", "sure").distinct()
    hits = hits.withColumn("end", F.col("start") + F.col("length"))
    # in order of start and then length, whatever lies within an earlier detection lies within the farthest-reaching one
    earlier = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    left = hits.withColumn("reach", F.max("end").over(earlier)).where("reach is null or end > reach")
    method = left.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("sure").alias("sure"))

    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.col("base.start")
    empty = F.array().cast("array<string>")
    return found.join(method, "row", "left").select(
        F.col("key").alias(key),
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"),
        joined(F.concat(F.col("base.label"), F.coalesce("more", empty))).alias("labels"),
        F.greatest(F.coalesce("sure", F.lit(0.0)), F.when(F.size("base") > 0, 0.6).otherwise(0.0)).alias("score"),
    )

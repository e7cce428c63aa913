"""Finds the product names that a misspelt search meant: all within two typing errors.

Two texts that are two edits apart become equal when up to two characters are left out of
each. So every text is filed under all its shortened forms, and only texts that share one
are compared. A long text has too many of these; but of its three thirds, two edits leave
one whole, so long texts are filed under their thirds instead. The shuffled rows grow with
the number of texts, however many names share a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
# Names with more characters are filed under their thirds.
LONG = 64


def plain_text(text: Column) -> Column:
    """Lower case, without spaces at the ends, and with single spaces between words."""
    return F.lower(F.trim(F.regexp_replace(text, " +", " ")))


def _without_one(text: Column, first: Column) -> Column:
    """The text's forms with one character left out, from the place ``first`` on."""
    return F.when(
        F.length(text) >= first,
        F.transform(
            F.sequence(first, F.length(text)),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
        ),
    ).otherwise(F.array().cast("array<string>"))


def _shortened(text: Column) -> Column:
    """The text and its forms with one or two characters left out."""
    one = _without_one(text, F.lit(1))
    # The second one comes later in the text, so that each pair is left out once.
    two = F.flatten(F.transform(one, lambda form, i: _without_one(form, i + 1)))
    return F.concat(F.array(text), one, two)


def _third(text: Column, length: Column, part: int, shift: int = 0) -> Column:
    """Where a text of ``length`` has its given third, what stands there in ``text``, moved by ``shift``."""
    start, end = F.floor(length * part / 3), F.floor(length * (part + 1) / 3)
    return F.concat_ws("|", F.lit(part), length, F.substring(text, (start + shift + 1).cast("int"), (end - start).cast("int")))


def filed(texts: DataFrame, column: str, searched: bool) -> DataFrame:
    """``key, <column>_id``: the hash of each text under all its keys, which are hashes too.

    Searched texts also allow for the lengths that edits give.
    """
    text, length = F.col(column), F.length(column)
    if searched:
        moves = range(-EDITS, EDITS + 1)
        thirds = F.array(*[_third(text, length + more, part, shift) for more in moves for part in range(3) for shift in moves])
        short, long = length <= LONG + EDITS, length > LONG - EDITS
    else:
        thirds = F.array(*[_third(text, length, part) for part in range(3)])
        short, long = length <= LONG, length > LONG
    none = F.array().cast("array<string>")
    # One text gives hundreds of keys, so the work is dealt by the number of texts, not their bytes.
    # Texts that are already dealt by their value, as distinct ones are, would be left in few tasks.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = F.concat(F.when(short, _shortened(text)).otherwise(none), F.when(long, thirds).otherwise(none))
    hashes = F.array_distinct(F.transform(keys, lambda k: F.xxhash64(k)))
    return texts.repartition(tasks, F.xxhash64(column)).select(F.xxhash64(column).alias(f"{column}_id"), F.explode(hashes).alias("key"))


def similar_names(typed: DataFrame, names: DataFrame) -> DataFrame:
    """``typed, name, edits`` for all texts at most two edits apart. Both inputs hold distinct texts.

    An edit inserts, deletes or replaces one character. Texts meet as hashes, since each is filed
    hundreds of times; whether two are close is decided by the texts themselves.
    """
    equal = typed.join(names, F.col("typed") == F.col("name")).withColumn("edits", F.lit(0))
    # The planner takes the keys for as few as the names, and would broadcast them all.
    met = filed(typed, "typed", True).join(filed(names, "name", False).hint("merge"), "key").filter("typed_id != name_id")
    met = met.select("typed_id", "name_id").distinct()
    for texts, column in ((typed, "typed"), (names, "name")):
        met = met.join(texts.select(F.xxhash64(column).alias(f"{column}_id"), column), f"{column}_id")
    near = met.select("typed", "name", F.levenshtein("typed", "name", EDITS).alias("edits")).filter("edits >= 0")
    return equal.unionByName(near)


def correct_searches(searches: DataFrame, descriptions: DataFrame) -> DataFrame:
    """For each text typed into the search box, every product name within two typing errors.

    ``searches`` has ``search_id`` and ``typed``, ``descriptions`` one column of names. Case and
    extra spaces don't count as errors, accents and punctuation do. A text that is close to no
    name has one row without a product. Null texts are left out, and a search that was logged
    twice counts once.
    """
    counted = searches.filter("typed is not null").groupBy("typed").agg(F.count_distinct("search_id").alias("searches"))
    # Both are read several times, and the names come from a scan of all sales.
    counted = counted.withColumn("plain", plain_text(F.col("typed"))).checkpoint()
    products = descriptions.toDF("product").filter("product is not null").distinct()
    products = products.withColumn("name", plain_text(F.col("product"))).checkpoint()
    found = similar_names(counted.select(F.col("plain").alias("typed")).distinct(), products.select("name").distinct())
    named = found.join(products, "name").select(F.col("typed").alias("plain"), "product", "edits")
    return counted.join(named, "plain", "left").select("typed", "searches", "product", "edits")

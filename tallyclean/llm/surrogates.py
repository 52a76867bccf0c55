"""Replacing personal data with keyed surrogates.

E-mail addresses, phone, card and social-security numbers, IP addresses, IBANs, access
tokens and titled personal names are replaced by made-up values of the same type, format,
script and (names) gender. The replacement depends only on the key and the value, so one
value gets one surrogate in every document. Before any text is changed, all distinct values
are checked together: two values never share a surrogate, and no surrogate is a value that
occurs in the documents; whoever clashes draws again. Personal names are taken apart first:
each surname and each given name gets one surrogate of its own, however the person is written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyclean.sources.workspace import checkpoint_root

#: Titles that a personal name follows.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Herr", "Frau", "Mme", "Sr", "Sra", "Господин", "Госпожа"]
#: Patterns of the values that are replaced, tried in this order at each place of a text.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "phone": "|".join([
        r"(?<![\p{L}\d+])\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
        r"(?<![\p{L}\d+])\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{1,4}){2,6}(?!\d)",
        r"(?<![\p{L}\d])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)",
        r"(?<![\p{L}\d])\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}(?!\d)",
        r"(?<![\p{L}\d])0\d(?:(?:-\d\d){4}|(?:\.\d\d){4}|(?: \d\d){4})(?!\d)",
        r"(?<![\p{L}\d])0\d{2,4}(?:-\d{3,4}-| \d{3,4} )\d{3,4}(?!\d)",
    ]),
    "ssn": r"(?<![\p{L}\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\p{L}\d])\d{4}(?:[ -]\d{4}){3}(?!\d)|(?<![\p{L}\d])\d{13,19}(?![\p{L}\d])",
    "iban": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?:[A-Z0-9]{1,3})?(?![\p{L}\d])",
    "token": r"(?<![\p{L}\d])(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,64}(?![\p{L}\d])",
    "name": rf"(?<!\p{{L}})(?:{'|'.join(TITLES)})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?(?!\p{{L}})",
}
ANY = "|".join(PATTERNS.values())
FEMALE_TITLES = r"^(?:Mrs|Ms|Miss|Frau|Mme|Sra|Госпожа)\b"
#: Given names by script and gender.
GIVEN = {
    ("latin", True): ["Anna", "Clara", "Elena", "Ida", "Julia", "Laura", "Maria", "Nora", "Paula", "Sofia"],
    ("latin", False): ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Victor"],
    ("cyrillic", True): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья", "Юлия"],
    ("cyrillic", False): ["Антон", "Борис", "Виктор", "Иван", "Лев", "Максим", "Олег", "Павел", "Роман", "Фёдор"],
}
#: Syllables that surnames are built from.
SYLLABLES = {
    "latin": ["bar", "den", "fal", "gor", "hem", "kel", "lin", "mor", "nas", "pel", "ros", "san", "tal", "ver", "win", "zan"],
    "cyrillic": ["бар", "ден", "фал", "гор", "хем", "кел", "лин", "мор", "нас", "пел", "рос", "сан", "тал", "вер", "вин", "зан"],
}
_LETTERS = {"latin": "abcdefghijklmnopqrstuvwxyz", "cyrillic": "абвгдежзиклмнопрстуфхцчшэюя"}


def kind_of(value: Column) -> Column:
    """Which of ``PATTERNS`` a found value is."""
    tests = [value.rlike(f"^(?:{pattern})$") for pattern in PATTERNS.values()]
    return F.coalesce(*[F.when(test, F.lit(name)) for name, test in zip(PATTERNS, tests)])


def _digest(key: str, *of: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *of), 512)


def _number(digest: Column, i: Column | int) -> Column:
    """A number below 65536 from the four hexadecimal digits of ``digest`` at place ``i``."""
    at = (F.lit(i) if isinstance(i, int) else i) % 31 * 4 + 1
    return F.conv(F.substring(digest, at, F.lit(4)), 16, 10).cast("int")


def _pick(options: list[str] | str, number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in options]), number % len(options) + 1)


def _same_shape(value: Column, digest: Column) -> Column:
    """``value`` with every digit and letter replaced by another of its kind, case and script."""
    def swap(c: Column, i: Column) -> Column:
        n = _number(digest, i)
        latin, cyrillic = _pick(_LETTERS["latin"], n), _pick(_LETTERS["cyrillic"], n)
        return (
            F.when(c.rlike(r"\d"), (n % 10).cast("string")).when(c.rlike(r"\p{IsCyrillic}"), F.when(c == F.lower(c), cyrillic).otherwise(F.upper(cyrillic)))
            .when(c.rlike(r"\p{L}"), F.when(c == F.lower(c), latin).otherwise(F.upper(latin))).otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _surname(name: Column, key: str, attempt: int) -> Column:
    """A surname of the same script, longer with every attempt."""
    digest = _digest(key, F.lit(f"surname {attempt}"), name)
    written = lambda script: F.initcap(F.concat(*[_pick(SYLLABLES[script], _number(digest, i)) for i in range(2 + min(attempt, 8))]))
    return F.when(name.rlike(r"\p{IsCyrillic}"), written("cyrillic")).otherwise(written("latin"))


def _given(name: Column, key: str, attempt: int) -> Column:
    """A given name of the same script and gender for ``name``, which starts with f or m and a
    space; a double name once single ones clash, and so on."""
    digest = _digest(key, F.lit(f"given {attempt}"), name)
    written = lambda script, female: F.array_join(F.array(*[_pick(GIVEN[script, female], _number(digest, i)) for i in range(1 + min(attempt, 8))]), "-")
    either = lambda script: F.when(name.startswith("f "), written(script, True)).otherwise(written(script, False))
    return F.concat(F.substring(name, 1, 2), F.when(name.rlike(r"\p{IsCyrillic}"), either("cyrillic")).otherwise(either("latin")))


def surrogate(value: Column, key: str, attempt: int = 0) -> Column:
    """The made-up value that stands for ``value``, which is no name; each ``attempt`` draws another."""
    digest = _digest(key, F.lit(str(attempt)), value)
    kind = kind_of(value)
    same = _same_shape(value, digest)
    ending = F.regexp_extract(value, r"\.(com|net|org)$", 1)
    email = F.concat(F.regexp_extract(same, r"^([^@]+@[^.]+)", 1), F.lit(".example."), F.when(ending == "", "com").otherwise(ending))
    ip = F.concat_ws(".", *[(_number(digest, i) % 254 + 1).cast("string") for i in range(4)])
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|\+\d)?", 1)
    phone = F.concat(country, F.substring(same, F.length(country) + 1, F.length(value)))
    head = F.substring(same, F.lit(1), F.length(value) - 1)
    valid = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(head, d.cast("string"))), lambda x: F.call_function("luhn_check", F.regexp_replace(x, "[ -]", "")))
    card = F.when(F.call_function("luhn_check", F.regexp_replace(value, "[ -]", "")), F.get(valid, F.lit(0))).otherwise(same)
    iban = F.concat(F.substring(value, 1, 2), F.substring(same, F.lit(3), F.length(value)))
    token = F.array_join(F.transform(F.split(value, ""), lambda c, i: _pick("0123456789abcdef", _number(digest, i) + _number(digest, i + 7))), "")
    return (
        F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "phone", phone).when(kind == "card", F.coalesce(card, same))
        .when(kind == "iban", iban).when(kind == "token", token).otherwise(same)
    )


def distinct_surrogates(values: DataFrame, key: str, draw: Callable[[Column, str, int], Column], most_attempts: int = 40) -> DataFrame:
    """One distinct surrogate for every distinct value of ``values`` (value).

    Values whose surrogate is already given, occurs among the values, or is wanted by
    another value too (the smaller one keeps it) draw again. Returns value, surrogate.
    """
    checkpoint_root(values.sparkSession)
    everything = values.distinct().checkpoint()
    waiting, given = everything, []
    for attempt in range(most_attempts):
        drawn = waiting.withColumn("surrogate", draw(F.col("value"), key, attempt)).checkpoint()
        taken = reduce(DataFrame.unionByName, [g.select("surrogate") for g in given], everything.select(F.col("value").alias("surrogate")))
        free = drawn.groupBy("surrogate").agg(F.min("value").alias("value")).join(taken, "surrogate", "left_anti").select("value", "surrogate").checkpoint()
        given.append(free)
        waiting = drawn.select("value").join(free, "value", "left_anti").checkpoint()
        if waiting.isEmpty():
            return reduce(DataFrame.unionByName, given)
    raise RuntimeError(f"no distinct surrogates left for some values after {most_attempts} attempts")


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct value of ``values`` (value), names part by part: the title
    stays, so the same person is recognised behind every title and with or without a given name."""
    is_name = F.coalesce(kind_of(F.col("value")) == "name", F.lit(False))
    others = distinct_surrogates(values.where(~is_name), key, surrogate)
    words = F.split("value", " ")
    given = F.when(F.size(words) > 2, F.concat(F.when(F.col("value").rlike(FEMALE_TITLES), "f ").otherwise("m "), words[1]))
    names = values.where(is_name).distinct().select("value", words[0].alias("title"), given.alias("given"), F.element_at(words, -1).alias("surname")).checkpoint()
    if names.isEmpty():
        return others
    surnames = distinct_surrogates(names.select(F.col("surname").alias("value")), key, _surname).toDF("surname", "new_surname")
    givens = distinct_surrogates(names.where("given is not null").select(F.col("given").alias("value")), key, _given).toDF("given", "new_given")
    written = F.concat_ws(" ", "title", F.substring("new_given", 3, 1 << 20), "new_surname")
    return others.unionByName(names.join(surnames, "surname").join(givens, "given", "left").select("value", written.alias("surrogate")))


def replace_personal_data(docs: DataFrame, key: str = "surrogates", count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by surrogates; other columns stay.

    ``key`` is the secret that the surrogates depend on. ``count`` names an added column with
    the number of replaced values. Null texts, and texts without personal data, stay as they
    are. Equal texts get equal results, so repeated rows stay repeated.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    # Every value has a digit, an at sign or a title.
    possible = text.rlike("[0-9@]") | reduce(Column.__or__, [text.contains(f"{title} ") | text.contains(f"{title}. ") for title in TITLES])
    values = F.when(possible, F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    found = docs.withColumn("_values", values)
    with_values = found.where(F.size("_values") > 0).withColumn("_key", F.sha2(F.col("text"), 256))
    texts = with_values.groupBy("_key").agg(F.first("_values").alias("_values")).checkpoint().select("_key", F.posexplode("_values").alias("_at", "value"))
    table = surrogate_table(texts.select("value"), key)
    new = texts.join(table, "value").groupBy("_key").agg(F.transform(F.sort_array(F.collect_list(F.struct("_at", "surrogate"))), lambda x: x["surrogate"]).alias("_new"))
    between = F.split(F.col("text"), ANY, -1)
    spliced = F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("a"), F.col("_new").alias("b")), lambda x: F.array(x["a"], F.coalesce(x["b"], F.lit(""))))), "")
    replaced = with_values.join(new, "_key").withColumn("text", spliced)
    extra = [] if count is None else [F.size("_values").cast("bigint").alias(count)]
    return found.where(F.size("_values") == 0).select(*docs.columns, *extra).unionByName(replaced.select(*docs.columns, *extra))

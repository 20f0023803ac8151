"""Replace personal data by keyed pseudonyms of the same format.

Numbers and dates are permuted by a Feistel network within the set of values of their own
format: a card number gives a valid card number, a date gives a date. Different values never
meet, and equal values stay equal in all documents, so records remain linked. All of it is
built-in SQL, without Python on the executors.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.frames import read_documents, without
from salescope.session import checkpoint_dir
from salescope.sources import path_exists

#: Setting that names the secret key. Whoever knows it can undo the permutation.
KEY_SETTING = "spark.salescope.pseudonym.key"
ROUNDS = 10

#: Country calling codes; those of three digits come last.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DATE = r"(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d[./][0-3]\d[./](?:19|20)\d\d)"
PHONES = (
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])",
    r"(?<![\d+])\+[1-9]\d{7,14}(?!\d)",
    # with separators; a date behind the number isn't part of it
    rf"(?<![\d+])(?:\+|00(?={COUNTRY}[ -]))[1-9](?:(?:(?:[ ./-]| ?\(|\) ?)(?!{DATE}))?\d){{7,14}}(?!\d)",
    # national numbers with a leading zero: in pairs, after an area code, or without separators
    r"(?<!\d)0[1-9](?:[ .-]\d\d){4}(?!\d)",
    r"(?<!\d)\(?0[1-9]\d{1,4}\)?[ /-](?:\d{6,8}|\d{3,4}[ -]\d{3,4}|\d{2,3}(?:[ -]\d\d){2,3})(?!\d)",
    r"(?<![\w.,])(?!0123456789)0[1-9]\d{8,9}(?!\w)",
    # nine digits without a leading zero
    r"(?<![\d.,])(?<!\d )[6-9]\d\d(?:(?: \d{3}){2}|(?: \d\d){3})(?! ?\d)",
)
#: Lengths of card numbers, the usual ones first.
CARD_LENGTHS = (16, 15, 14, 13, 19, 18, 17)
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)+",
    "address": rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)",
    "iso_date": r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])",
    "year_first_date": r"(?<![\d/])(?:19|20)\d\d/[01]?\d/[0-3]?\d(?![\d/])",
    "dotted_date": r"(?<![\d.])[0-3]?\d\.[01]?\d\.(?:19|20)\d\d(?!\d|\.\d)",
    "slashed_date": r"(?<![\d/])[0-3]?\d/[0-3]?\d/(?:19|20)\d\d(?![\d/])",
    "phone": "|".join(PHONES),
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
}
#: Layouts of dates by their form, the first that fits. With slashes the month comes first if it can.
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"\d{4}/\d\d?/\d\d?": "yyyy/M/d",
    r"\d\d[.]\d\d[.](19|20)\d\d": "dd.MM.yyyy",
    r"\d\d?[.]\d\d?[.](19|20)\d\d": "d.M.yyyy",
    r"(0\d|1[0-2])/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d\d/\d\d/\d{4}": "dd/MM/yyyy",
    r"(0?\d|1[0-2])/\d\d?/\d{4}": "M/d/yyyy",
    r"\d\d?/\d\d?/\d{4}": "d/M/yyyy",
}


def _permuted(value: str, high: str, low: str, key: str) -> str:
    """SQL that permutes ``value`` among the numbers from 0 to ``high * low - 1``.

    The value is split into two digits, of base ``high`` and ``low``. Each round adds a keyed
    hash of one to the other, which can always be subtracted again.
    """
    def keyed(half: str, base: str) -> str:
        text = f"concat_ws(':', '{key}', i, {high}, {low}, {half})"
        return f"cast(conv(substr(sha2({text}, 256), 1, 15), 16, 10) AS bigint) % {base}"

    return (f"aggregate(sequence(1, {ROUNDS}), named_struct('h', {value} div {low}, 'l', {value} % {low}), "
            f"(s, i) -> if(i % 2 = 0, named_struct('h', (s.h + {keyed('s.l', high)}) % {high}, 'l', s.l), "
            f"named_struct('h', s.h, 'l', (s.l + {keyed('s.h', low)}) % {low})), s -> s.h * {low} + s.l)")


def _permuted_digits(digits: str, key: str) -> str:
    """SQL that permutes a string of 2 to 18 digits among all strings of its length."""
    high, low = (f"cast(power(10, {half}) AS bigint)" for half in (f"length({digits}) div 2", f"length({digits}) - length({digits}) div 2"))
    return f"lpad({_permuted(f'cast({digits} AS bigint)', high, low, key)}, length({digits}), '0')"


def _laid_out(digits: str, like: str) -> str:
    """SQL that puts ``digits`` where the string ``like`` has its own."""
    return (f"aggregate(split({like}, ''), named_struct('t', '', 'n', 1), (s, c) -> if(c RLIKE '[0-9]', "
            f"named_struct('t', concat(s.t, substr({digits}, s.n, 1)), 'n', s.n + 1), "
            f"named_struct('t', concat(s.t, c), 'n', s.n)), s -> s.t)")


def pseudonym(value: str, key: str) -> str:
    """SQL for the pseudonym of one found string; a number or date that isn't valid stays."""
    key = key.replace("\\", "\\\\").replace("'", "\\'")
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    payload = _permuted_digits(f"substr({digits}, 1, length({digits}) - 1)", key)
    card = f"transform(array({payload}), p -> concat(p, filter(sequence(0, 9), d -> luhn_check(concat(p, d)))[0]))[0]"
    # A country code in front stays, so that a number keeps its country.
    country = f"regexp_extract({value}, r'^((?:\\+|00){COUNTRY}[ .-]?)?', 1)"
    rest = f"substr({value}, length({country}) + 1)"
    octets = f"transform(split({value}, '[.]'), o -> cast(o AS bigint))"
    number = f"aggregate({octets}, 0L, (n, o) -> n * 256 + o)"
    address = (f"transform(array({_permuted(number, '65536L', '65536L', key)}), n -> concat_ws('.', n div 16777216, "
               f"n div 65536 % 256, n div 256 % 256, n % 256))[0]")
    cases = [f"WHEN {value} LIKE '%@%' THEN concat('u', substr(sha2(concat_ws(':', '{key}', lower({value})), 256), 1, 16), '@example.com')",
             f"WHEN {value} RLIKE r'^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+$' THEN {address}"]
    layouts = " ".join(f"WHEN {value} RLIKE r'^{form}$' THEN '{layout}'" for form, layout in DATE_FORMATS.items())
    # 17 * 4297 days lie between the first day of 1900 and the last of 2099
    day = f"cast(datediff(to_date(try_to_timestamp({value}, layout)), DATE'1900-01-01') AS bigint)"
    date = f"date_format(date_add(DATE'1900-01-01', cast({_permuted(day, '17L', '4297L', key)} AS int)), layout)"
    cases.append(f"WHEN {value} RLIKE r'^({'|'.join(DATE_FORMATS)})$' THEN "
                 f"coalesce(transform(array(CASE {layouts} END), layout -> {date})[0], {value})")
    cases += [f"WHEN length({digits}) >= 13 AND {value} NOT RLIKE r'^([+]|00)' THEN if(luhn_check({digits}), {_laid_out(card, value)}, {value})",
              f"ELSE concat({country}, {_laid_out(_permuted_digits(f"regexp_replace({rest}, '[^0-9]', '')", key), rest)})"]
    return f"CASE {' '.join(cases)} END"


def _card_pattern(text: str) -> str:
    """SQL for a pattern of the valid card numbers in a text, or null if it has none.

    A card number may stand between other numbers, so each length is tried from the start of
    each group of digits. Only the last group may have fewer than four digits.
    """
    tried = ", ".join(rf"regexp_extract_all({text}, r'(?<![\d+])(?=[3-6]|2[2-7])(?=(\d(?:[ -]?\d){{{size - 1}}})(?!\d|[A-Za-z0-9._%+-]*+@))', 1)"
                      for size in CARD_LENGTHS)
    valid = (f"array_distinct(filter(concat({tried}), c -> c NOT RLIKE r'(^|[ -])\\d{{1,3}}[ -]' "
             f"AND luhn_check(regexp_replace(c, '[ -]', ''))))")
    return (f"if({text} RLIKE r'\\d(?:[ -]?\\d){{12}}', transform(array({valid}), "
            rf"c -> if(size(c) > 0, concat(r'(?<![\d+])(?:', array_join(c, '|'), r')(?!\d)'), NULL))[0], NULL)")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and social security numbers, and dates.

    Adds ``n_personal``, how many strings were replaced; a column of that name is replaced,
    all others stay. Card numbers must pass their check digit, dates must exist; what fails
    stays as it is. A null text stays null, with none found. Repeated rows are treated alike.
    Dates with slashes are read month first if that is possible, else day first; only across
    these two readings may different dates get the same pseudonym.
    """
    numbers = "|".join(p for kind, p in PATTERNS.items() if kind != "email")
    found = f"{PATTERNS['email']}|(?=[0-9+(])(?:{numbers})"
    marked = docs.select(*without(docs, "n_personal"), F.expr(_card_pattern(f"`{text_col}`")).alias("__cards"))
    # Cards are cut out first; other numbers are looked for in the pieces between them.
    pieces = f"split(`{text_col}`, __cards, -1)"
    others = f"transform({pieces}, s -> regexp_extract_all(s, r'{found}', 0))"
    cards = f"transform(regexp_extract_all(`{text_col}`, __cards, 0), c -> array(c))"
    text = marked.select(*without(marked, "__cards"), "__cards", F.struct(
        # all of these hold a digit or an at sign, which most texts lack
        F.expr(f"CASE WHEN __cards IS NOT NULL THEN flatten(zip_with({others}, {cards}, (o, c) -> concat(o, coalesce(c, array())))) "
               f"WHEN `{text_col}` RLIKE '[0-9@]' THEN regexp_extract_all(`{text_col}`, r'{found}', 0) ELSE array() END").alias("old")).alias("__found"))
    between = (f"if(__cards IS NULL, split(`{text_col}`, r'{found}', -1), "
               f"flatten(transform({pieces}, s -> split(s, r'{found}', -1))))")
    swapped = text.withColumn("__found", F.when(F.size("__found.old") > 0, F.struct(
        F.col("__found.old"), F.expr(f"transform(__found.old, v -> {pseudonym('v', key)})").alias("new"),
        F.expr(between).alias("between"))))
    joined = F.expr("array_join(transform(__found.between, (b, i) -> concat(b, coalesce(get(__found.new, i), ''))), '')")
    changed = F.expr("size(filter(arrays_zip(__found.old, __found.new), x -> x.old <> x.new))").cast("long")
    return swapped.select(*(F.when(F.col("__found").isNull(), F.col(c)).otherwise(joined).alias(c) if c == text_col else F.col(c)
                            for c in text.columns if c not in ("__cards", "__found")),
                          F.when(F.col("__found").isNull(), F.lit(0)).otherwise(changed).cast("long").alias("n_personal"))


def pseudonym_key(spark: SparkSession) -> str:
    """The key of ``KEY_SETTING``, or else a random one, kept in the shared checkpoint folder.

    The same key gives the same pseudonyms in later runs. Whoever may read the folder can undo them."""
    key = spark.conf.get(KEY_SETTING, None)
    path = f"{checkpoint_dir(spark)}/pseudonym-key"
    if not key and not path_exists(spark, path):
        spark.createDataFrame([(secrets.token_hex(32),)], "key string").coalesce(1).write.text(path)
    return key or spark.read.text(path).first()[0]


def personal_data_removal(spark: SparkSession, path: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, and how many were set."""
    return replace_personal_data(read_documents(spark, path).select("doc_id", "text"), pseudonym_key(spark))

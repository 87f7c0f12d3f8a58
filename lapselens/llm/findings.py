"""Labelled findings that the secret scan learns from where nobody has labelled any.

All of them are made up: sentences and lines of code around random values, half of
them credentials, half what scanners often take for one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CREDENTIALS = [
    "aws_access_key_id = AKIA{upper16}", "the key AKIA{upper16} was left in the log", "AKIA{upper16} {word} {word}",
    "export AWS_SECRET_ACCESS_KEY={mixed40}", "token: ghp_{mixed36}", "clone it with ghp_{mixed36} and {word}", "gho_{mixed36}",
    'api_key="{hex32}"', "{word} {word} api key: {mixed24}", 'secret = "{hex40}"', 'set token = "{hex40}" now',
    'password = "{short}&{digits2}"', "db_password: {word}{digits4}!", "{word} password: {word}{digits1}{word}!", 'password = "{short}"', "pwd={mixed24}",
    '{"client_secret": "{mixed24}"}', "Authorization: Bearer {mixed40}", "auth_token={hex64}", "billing uses sk_live_{mixed24} {word}",
    'passphrase: "{word} {word} {word} {word}"', "SECRET_KEY = '{mixed40}'", "credentials: {hex40}",
]
LOOKALIKES = [
    "commit {hex40} mends the build", "{word} merged {hex40} into main", "{word} {hex40} {word}", "sha256: {hex64}",
    'checksum = "{hex64}"', "md5 {hex32} of the file", 'etag: "{hex32}"', 'id = "{uuid}"', "request {uuid} failed", "{word} {uuid} {word}",
    "order {digits16} shipped", "{word} {digits16} {word}", "account number: {digits16}", "invoice_{digits16} is due",
    "serial {upper16}{digits4}", "tracking number {upper16}{digits2}", "see {word}/{word}-{word}-{digits2}/{word}-index",
    "{word}-{word}-{word}-{digits2}-{word}", "call {word}_{word}_{word}_{digits4}", "image {mixed40}{mixed40}{mixed40}{mixed40} {word}",
    "token = getTokenOf{word}2({word})", "password: required", 'password = os.environ["DB_{digits2}"]', "secret = None",
    "max_tokens: {digits4}", "token_count = {digits2}", "api_key = YOUR_API_KEY", 'example token = "{hex40}"',
    'password = "{short}" # test', "dummy secret: {mixed24}",
]
COPIES = 40
EXAMPLE_PATH = "tests/fixtures/settings.py"
PLAIN_WORDS = ("river", "winter", "table", "letter", "morning", "garden", "window", "number")


def _value(kind: str, size: int, place: int, words: Sequence[str]) -> Column:
    """A random value of one kind, fixed by the row's ``copy`` and its place in the text."""
    digest = F.sha2(F.concat_ws(":", F.col("copy"), F.lit(place)), 256)
    mixed = F.translate(F.base64(F.unhex(digest)), "+/=\r\n", "xY")
    if kind == "word":
        return F.element_at(F.array(*map(F.lit, words)), (F.pmod(F.xxhash64(digest), F.lit(len(words))) + 1).cast("int"))
    if kind == "uuid":
        return F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    if kind == "short":
        return F.concat(F.lit("T"), F.substring(mixed, 1, 5), F.lit("4"), F.substring(mixed, 9, 3))
    text = {"hex": digest, "digits": F.translate(digest, "abcdef", "135790"), "upper": F.upper(mixed), "mixed": mixed}[kind]
    return F.substring(text, 1, size)


def example_texts(spark: SparkSession, words: Sequence[str] = ()) -> DataFrame:
    """Texts with one finding each: ``doc_id``, ``text``, ``path`` and ``label`` (1 for a credential).

    ``words`` are common words of the texts to scan.  One copy in eight lies in a
    file of examples, where nothing is a credential.
    """
    words, rows = list(words[:200]) or PLAIN_WORDS, []
    for label, templates in ((1.0, CREDENTIALS), (0.0, LOOKALIKES)):
        for template in templates:
            parts = re.split(r"\{([a-z]+)(\d*)\}", template)
            text = [F.lit(parts[0])]
            for i in range(1, len(parts), 3):
                text += [_value(parts[i], int(parts[i + 1] or 0), 1000 * len(rows) + i, words), F.lit(parts[i + 2])]
            rows.append(F.struct(F.lit(len(rows)).alias("template"), F.concat(*text).alias("text"), F.lit(label).alias("label")))
    example = F.col("copy") % 8 == 7
    return spark.range(COPIES).withColumnRenamed("id", "copy").select("copy", F.inline(F.array(*rows))).select(
        (F.col("copy") * len(rows) + F.col("template")).alias("doc_id"), "text", F.when(example, EXAMPLE_PATH).alias("path"),
        F.when(example, 0.0).otherwise(F.col("label")).alias("label"))

"""Synthetic labelled sentences for training a PII detector when no annotated data is available.

Every value is generated from a template in which ``#`` is a digit, ``^`` an uppercase letter, ``~`` a lowercase letter,
``%`` a hexadecimal digit, ``&`` an uppercase letter or digit, and ``*`` any letter or digit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewlens.llm.columns import typed_literal, let

_PLACEHOLDER_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "~": ascii_lowercase,
    "%": digits + "abcdef",
    "&": ascii_uppercase + digits,
    "*": ascii_letters + digits,
}
_PREFIX_TEMPLATES = (
    "",
    "~~~ ~~~~~ ",
    "^~~~~ ~~, ~~~~ ",
    "~~~~~~~.\n",
    "the ~~~~ of ",
    "^^^^!! ^^!! ",
    "~~ and ~~~~~~ ",
)
_SUFFIX_TEMPLATES = ("", " ~~~~ ~~", ", ~~~~~", " ~~~.\n^~~", "\n^~~~", "; ~~~")
_NUM_PARTITIONS = 4


@dataclass(frozen=True)
class TemplateFamily:
    """Value templates (``masks``) and their prefixes (``leads``) for a PII ``kind``, or for hard negatives if None."""

    kind: str | None
    leads: Sequence[str]
    masks: Sequence[str]


_NO_CONTEXT = ("",)
_NON_PII_CONTEXTS = (
    "order ",
    "Invoice no. ",
    "SKU ",
    "part ",
    "serial: ",
    "ticket ",
    "ref ",
    "total ",
)
_KEY_VALUE_CONTEXTS = ("Note: ", "color=", 'name = "', "?page=", "Licence: ")
_NUMBER_TEMPLATES = (
    "##########",
    "#########",
    "### ### ####",
    "###-####",
    "#### ######",
    "### ## ####",
)
_DATE_TEMPLATES = ("19##-0#-1#", "0#/2#/19##", "1#.0#.20##", "20##/1#/0#", "#/#/19##")
_DIGEST_TEMPLATES = ("%" * 18, "%" * 24, "%" * 32, "%" * 40, "%" * 64)

TEMPLATE_FAMILIES = (
    TemplateFamily(
        "email",
        ("", "Email ", "write to "),
        ("~~~ [at] ~~~~~ [dot] com", "~~~.~~~~(at)~~~~.~~", "~~## @ ~~~.org"),
    ),
    TemplateFamily(
        "email",
        ("", "contact: ", "mail "),
        ("~~~~~ at ~~~~~~ dot com", "~~.~~~~ at ~~~~ dot org"),
    ),
    TemplateFamily(
        None,
        _NO_CONTEXT,
        (
            "~~~~ at ~~~~~.com",
            "~~~~~~ at ~~~.~~~~~.org",
            "~~~ at ##.##",
            "~~~~ at ~~~~.^~~~",
        ),
    ),
    TemplateFamily(
        None,
        _NO_CONTEXT,
        (
            "~~~~ at ###.##.#.##",
            "~~~~~ at ~~~~~.##",
            "~~ at ~~~ dot ~~~~~~",
            "^~~ at ~~~~~~~~~.~~",
        ),
    ),
    TemplateFamily(
        "ip",
        ("", "client ", "IPv6: "),
        ("2001:db8::%%%%", "fe80::%%%:%%%%:%%%%", ":".join(["%%%%"] * 8)),
    ),
    TemplateFamily(
        None,
        ("", "from ", "login at "),
        ("1#:3#:0#", "#:##:##", "#:#:#", "0#:##:##:###"),
    ),
    TemplateFamily(
        "phone",
        ("", "call ", "Tel: "),
        ("(###) ###-####", "###-###-####", "###.###.####", "(###)###-####"),
    ),
    TemplateFamily(
        "phone",
        ("", "Telefon ", "fax "),
        ("0## #### ####", "0# ## ## ## ##", "0###/#######"),
    ),
    TemplateFamily(
        "phone", ("call me on ", "Phone: ", "mobile ", "tel. "), _NUMBER_TEMPLATES
    ),
    TemplateFamily(
        None, _NON_PII_CONTEXTS, (*_NUMBER_TEMPLATES, "###-###-####", "###-##-####")
    ),
    TemplateFamily(
        None,
        _NO_CONTEXT,
        (
            *_NUMBER_TEMPLATES,
            "#" * 7,
            "#" * 13,
            "#" * 16,
            "#" * 19,
            "#### #### #### ####",
        ),
    ),
    TemplateFamily(
        None,
        _NO_CONTEXT,
        (
            "19##-20##",
            "#.######",
            "# ### ### people",
            "##.###.### EUR",
            "1# 2# 3# 4#",
            "(19##) ##-##",
        ),
    ),
    TemplateFamily(
        None,
        ("", "ISBN ", "version "),
        ("978-#-###-#####-#", "#.##.#.####", "9##.###.##.###", "#.#.#", "1#.#.##"),
    ),
    TemplateFamily(
        "national_id", ("", "SSN ", "social security number: "), ("###-##-####",)
    ),
    TemplateFamily(
        "national_id",
        ("SSN: ", "tax id ", "national ID "),
        ("#########", "### ## ####"),
    ),
    TemplateFamily(
        "iban",
        ("", "IBAN: ", "account "),
        ("DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14, "FR" + "#" * 25),
    ),
    TemplateFamily(
        None,
        ("", *_NON_PII_CONTEXTS),
        ("^^######", "^^##^^^^", "^^## ^^^^", "^^#########"),
    ),
    TemplateFamily(
        "birth_date", ("born ", "born on ", "DOB: ", "date of birth "), _DATE_TEMPLATES
    ),
    TemplateFamily(
        None, ("", "on ", "updated: ", "due "), (*_DATE_TEMPLATES, "20##-0#-1# 1#:0#")
    ),
    TemplateFamily(
        "secret",
        ("password=", "pwd: ", "Password: ", "passwd = '"),
        ("*" * 8, "^~~~~~##!", "~~~~~~#", *_DIGEST_TEMPLATES),
    ),
    TemplateFamily(
        "secret",
        ('token = "', "api_key=", "secret: ", "Bearer "),
        ("*" * 24, "*" * 40, *_DIGEST_TEMPLATES[1:]),
    ),
    TemplateFamily(
        "secret",
        ("", "", "key "),
        ("AKIA" + "&" * 16, "AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
    ),
    TemplateFamily(
        None,
        ("", "commit ", "sha256: ", "checksum=", "uuid "),
        (*_DIGEST_TEMPLATES, "%%%%%%%%-%%%%-%%%%-%%%%-" + "%" * 12),
    ),
    TemplateFamily(
        None, _KEY_VALUE_CONTEXTS, ("~~~~~~~", "^~~~~~~~~", "^~~~~~-#.#", "~~~~##")
    ),
    TemplateFamily(
        None,
        ("the key point: ", "password: ", "token: "),
        ("~~~~~~", "~~~~~~~~.", "^~~~~~~"),
    ),
    TemplateFamily(
        None,
        _NO_CONTEXT,
        (
            "^" * 20,
            "^" * 22,
            "^" * 27,
            "^" * 36,
            "^^^^^^_^^^^^^^_^^^^^^^",
            "~~~~^~~~~~~^~~~~^~~~~~",
        ),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ground-truth ``spans``, sampling families uniformly. Deterministic per seed."""
    templates = [
        [
            {"kind": family.kind, "lead": lead, "mask": mask}
            for lead, mask in product(family.leads, family.masks)
        ]
        for family in TEMPLATE_FAMILIES
    ]
    families = typed_literal(
        templates, "array<array<struct<kind: string, lead: string, mask: string>>>"
    )

    def sample_index(salt: str, size: Column, *extra_keys: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{salt}:{seed}"), "id", *extra_keys), size
        ).cast("int")

    def choose(salt: str, options: Column) -> Column:
        return options[sample_index(salt, F.size(options))]

    def fill_template(salt: str, template: Column) -> Column:
        def fill_placeholder(symbol: Column, index: Column) -> Column:
            alphabet = F.try_element_at(
                typed_literal(_PLACEHOLDER_ALPHABETS, "map<string, string>"), symbol
            )
            sampled = let(
                alphabet,
                lambda chars: F.substring(
                    chars, sample_index(salt, F.length(chars), index) + 1, 1
                ),
            )
            return F.coalesce(sampled, symbol)

        return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")

    df = spark.range(0, num_rows, 1, _NUM_PARTITIONS).withColumn(
        "form", choose("form", choose("family", families))
    )
    parts_df = df.select(
        "form.kind",
        F.concat(
            fill_template("before", choose("filler", F.lit(list(_PREFIX_TEMPLATES)))),
            "form.lead",
        ).alias("before"),
        fill_template("value", F.col("form.mask")).alias("value"),
        fill_template("after", choose("ending", F.lit(list(_SUFFIX_TEMPLATES)))).alias(
            "after"
        ),
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
    )
    spans = F.filter(F.array(span), lambda candidate: candidate["kind"].isNotNull())
    return parts_df.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )

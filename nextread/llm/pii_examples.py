"""Synthetic labeled sentences for training the span classifier when no annotations exist.

Real PII is rarely available as training data. These sentences combine random values in PII and
non-PII formats with both types of context, so the classifier must weigh format against context:
nine digits are PII after "SSN" but not after "order".
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    map_from_arrays,
    pmod,
    replace,
    split,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from nextread.llm.pii_candidates import luhn_sum

# Replacement alphabet for each format placeholder. A trailing "$" becomes a Luhn check digit.
_PLACEHOLDERS = {
    "#": digits,
    "!": digits[2:],
    "?": ascii_lowercase,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "&": ascii_uppercase + "234567",
    "*": ascii_letters + digits,
    "`": ascii_letters + digits + "+/",
    ";": ascii_letters + digits + "-_",
    "~": [str(octet) for octet in range(256)],
}

# Prefixes and suffixes for a value. Alternatives are separated by "|", here and below.
_NEUTRAL_PREFIXES = "|it is |see |and then |was |here: |from (|und |de la "
_ORDER_PREFIXES = "order |invoice no. |ref: |tracking number |serial |SKU "
_CONTACT_PREFIXES = "call |call me on |phone: |Tel. |mobile |fax |Telefon |contact "
_PAYMENT_PREFIXES = "card |card number: |Visa |paid by card |carte "
_IDENTITY_PREFIXES = "SSN |ssn: |social security number |tax ID "
_ASSIGNMENT_PREFIXES = (
    'password=|passwd = \'|pwd=|secret: "|token = "|api_key=|token=|Passwort='
)
_CREDENTIAL_PREFIXES = f"{_ASSIGNMENT_PREFIXES}|password: |token: |API key: |Bearer "
_SETTING_PREFIXES = "name=|color: |mode = \"|lang=|Note: |id=|title: '"
_SUFFIXES = '| and so on|. Next|, then|\n|) or| for now|" in'

_JWT_TEMPLATES = "|".join(
    f"eyJ{';' * size}.eyJ{';' * 2 * size}.{';' * 43}" for size in (17, 33, 70)
)
_PRIVATE_KEY_TEMPLATES = "|".join(
    f"-----BEGIN {kind}PRIVATE KEY-----\n{('`' * 64 + '\n') * lines}-----END {kind}PRIVATE KEY-----"
    for kind, lines in (("", 1), ("EC ", 3), ("RSA ", 6))
)

# Each template is (PII kind, prefixes, formats). The kind is None for negative examples.
_EXAMPLE_TEMPLATES = (
    (
        "email",
        _NEUTRAL_PREFIXES,
        "????.##@?????.com|??é??@????.fr|?????@??ü??.de|??? @ ?????.org",
    ),
    (
        "email",
        _NEUTRAL_PREFIXES,
        "????? [at] ???? [dot] com|???.????(at)?????(dot)net|??????[at]???.org",
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        "???? @ ?????|???? @??????|?????@#.#.#|????@#x.png|??? (at) ????|???@????",
    ),
    ("ip", _NEUTRAL_PREFIXES, "~.~.~.~|~[.]~[.]~[.]~|~.~.~[.]~"),
    (
        "ip",
        _NEUTRAL_PREFIXES,
        "2%%%:%%%:%%%%:%:%%%%:%%:%%%%:%%%%|2%%%:%%%::%%%%:%%|fe80::%%%%:%%%:%%:%",
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        "9##.###.7##.###|##:##:##|%%:%%:%%:%%:%%:%%|#.#.#.#.#.#|#:##:##",
    ),
    (None, "version |Version: ", "#.#.#.#|#.##.#.###"),
    (
        "card",
        f"{_NEUTRAL_PREFIXES}|{_PAYMENT_PREFIXES}",
        "4##############$|5##############$|37############$",
    ),
    (
        "card",
        f"{_NEUTRAL_PREFIXES}|{_PAYMENT_PREFIXES}",
        "4### #### #### ###$|5###-####-####-###$|4###########$",
    ),
    (
        "card",
        _PAYMENT_PREFIXES,
        "4###############|5### #### #### ####|37## ###### #####",
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        "################|1############|978##########|19## 19## 20## 20##",
    ),
    (None, _ORDER_PREFIXES, "4###############|####-####-####-####|##################"),
    (
        "phone",
        f"{_NEUTRAL_PREFIXES}|{_CONTACT_PREFIXES}",
        "(!##) !##-####|!##-!##-####|+1 (!##) !##-####",
    ),
    (
        "phone",
        f"{_NEUTRAL_PREFIXES}|{_CONTACT_PREFIXES}",
        "0# ## ## ## ##|0## #### ####|!##.!##.####",
    ),
    (
        "phone",
        _CONTACT_PREFIXES,
        "!#########|!##-####|0###/#######|!## !## ####|!## ## ## ##|0#### ######",
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        "20##-0#-1#|1#.0#.19##|19##-20##|##.##|###.####|## ### ###|##########|##-##",
    ),
    (None, _NEUTRAL_PREFIXES, "!##-###|##/##|### ###|#### ####|## ## ##"),
    (
        None,
        _ORDER_PREFIXES,
        "###-###-####|##########|#########|###-##-####|####-######",
    ),
    ("national_id", f"{_NEUTRAL_PREFIXES}|{_IDENTITY_PREFIXES}", "###-##-####"),
    ("national_id", _IDENTITY_PREFIXES, "#########|### ## ####"),
    (None, _NEUTRAL_PREFIXES, "#########|0.#########"),
    (
        "bank_account",
        f"{_NEUTRAL_PREFIXES}|IBAN ",
        "DE## #### #### #### #### ##|GB##^^^^##############",
    ),
    (
        "bank_account",
        f"{_NEUTRAL_PREFIXES}|IBAN ",
        "FR#########################|NL## ^^^^ #### #### ##",
    ),
    (
        None,
        f"{_NEUTRAL_PREFIXES}|{_ORDER_PREFIXES}",
        "X^##########|Q^## #### ####|Z^##&&&&&&&&&&&&&&",
    ),
    (
        "secret",
        f"{_NEUTRAL_PREFIXES}|{_CREDENTIAL_PREFIXES}",
        f"AKIA{'&' * 16}|AKIA{'^' * 16}|ghp_#{'*' * 35}",
    ),
    ("secret", f"{_NEUTRAL_PREFIXES}|{_CREDENTIAL_PREFIXES}", _JWT_TEMPLATES),
    ("secret", f"{_NEUTRAL_PREFIXES}|{_ASSIGNMENT_PREFIXES}", _PRIVATE_KEY_TEMPLATES),
    ("secret", _CREDENTIAL_PREFIXES, f"{'%' * 18}|{'%' * 32}|{'%' * 40}|#{'*' * 23}"),
    ("secret", f"{_ASSIGNMENT_PREFIXES}|password: ", "^?????##|??????#|**#*****#***"),
    ("secret", _ASSIGNMENT_PREFIXES, "????????|^?????^????"),
    (
        None,
        f"{_NEUTRAL_PREFIXES}|commit |sha1: ",
        f"{'%' * 40}|{'%' * 32}|{'%' * 18}|{'^' * 17}|{'^' * 20}",
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%|????-?????-20##-????|?????_????????_v#",
    ),
    (
        None,
        _SETTING_PREFIXES,
        "????????|^??????|??????##|########|%%%%%%%%%%%%%%%%%%|?????-????",
    ),
    (None, "the secret: |password: |a token: ", "????????|^??????"),
    (None, "https:|http:", "//?????.com/????|//???.????.org/#####"),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int, seed: int = 42
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and labeled ``spans`` (``kind``, ``start``, ``end``)."""

    def sample_element(options: Column, *salts: Column) -> Column:
        return options[pmod(xxhash64(lit(seed), "id", *salts), F.size(options))]

    def sample_alternative(alternatives: Column, name: str) -> Column:
        return sample_element(split(alternatives, r"\|"), lit(name)).alias(name)

    def fill_placeholder(character: Column, index: Column) -> Column:
        return coalesce(
            sample_element(try_element_at(alphabets, character), index), character
        )

    alphabets = map_from_arrays(
        lit(list(_PLACEHOLDERS)),
        array(
            *(split(lit(" ".join(options)), " ") for options in _PLACEHOLDERS.values())
        ),
    )
    kind, prefixes, formats = (
        lit(list(column))[col("id") % len(_EXAMPLE_TEMPLATES)]
        for column in zip(*_EXAMPLE_TEMPLATES, strict=True)
    )
    parts_df = spark.range(count).select(
        kind.alias("kind"),
        sample_alternative(prefixes, "lead"),
        array_join(
            transform(
                split(sample_alternative(formats, "format"), ""), fill_placeholder
            ),
            "",
        ).alias("value"),
        sample_alternative(lit(_SUFFIXES), "ending"),
    )
    check_digit = pmod(-luhn_sum(concat("value", lit("0"))), lit(10)).cast("string")
    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return parts_df.select(
        concat("lead", replace("value", lit("$"), check_digit), "ending").alias("text"),
        F.filter(array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )

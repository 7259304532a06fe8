"""Synthetic training sentences for sites without their own labelled data. All values are randomly generated."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each of these placeholders in a template is replaced by one random character from its alphabet.
ALPHABETS = {
    "#": "0123456789",
    "~": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "*": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
}

# Per PII kind: cue prefixes, unambiguous templates, and ambiguous templates that are PII only after a cue prefix.
KINDS = {
    "mailbox": (
        ("mail me: ", "contact ", "write to ", "Kontakt: ", "correo "),
        (
            "????? [at] ?????? [dot] com",
            "???.????(at)?????.org",
            "?????? at ????? dot net",
            "????## [at] ?????.??",
        ),
        (),
    ),
    "device": (
        ("client ", "IPv6 address ", "MAC: ", "login from ", "the host is "),
        (
            "2001:~~~:~~~~::~~~:~~~~",
            "~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
            "~~:~~:~~:~~:~~:~~",
        ),
        (),
    ),
    "account": (
        (
            "card number ",
            "IBAN: ",
            "my account ",
            "Konto ",
            "carte ",
            "paid with Visa ",
            "tarjeta ",
        ),
        (
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "FR## #### #### #### #### #### ###",
        ),
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "##########",
            "########",
        ),
    ),
    "telephone": (
        (
            "call ",
            "phone: ",
            "Tel. ",
            "my mobile is ",
            "Telefon ",
            "téléphone : ",
            "fax ",
        ),
        (
            *(
                "(###) ###-####",
                "###-###-####",
                "###.###.####",
                "0# ## ## ## ##",
                "1-###-###-####",
            ),
            *("###-###-#### ###-###-####", "(###) ###-####, (###) ###-####"),
        ),
        (
            *("###-####", "##########", "0### #######", "### ### ###", "0##/#######"),
            *(
                "###-#### or ###-####",
                "###-####, ###-####, ###-####, ###-####",
                "###-#### ###-#### ###-####",
            ),
        ),
    ),
    "identity": (
        (
            "SSN ",
            "social security number ",
            "passport no. ",
            "tax id: ",
            "Ausweis ",
            "pasaporte ",
        ),
        ("###-##-####",),
        ("^########", "^^######^", "### ## ####"),
    ),
    "birthday": (
        ("born on ", "date of birth: ", "DOB ", "geboren am ", "date de naissance "),
        (),
        ("19##-0#-1#", "1#/0#/19##", "2#.0#.19##"),
    ),
    "secret": (
        (
            'token = "',
            "api_key: ",
            "password=",
            "Bearer ",
            "the secret is '",
            "ACCESS_KEY=",
            "secret = ",
        ),
        (),
        (
            *(
                "~" * 32,
                "~" * 40,
                "#" + "*" * 23,
                "??_#" + "*" * 35,
                "^^^^#^^^#^^^^#^^^^^^",
            ),
            *(
                "/".join(["*" * 13] * 3),
                "*" * 17 + "+" + "*" * 9 + "/" + "*" * 15 + "=",
                "?^" * 11 + "==",
            ),
        ),
    ),
    "token": (
        ("token: ", "Authorization: Bearer ", "export KEY=", 'key = "'),
        (
            "ghp_" + "*" * 36,
            "AKIA" + "^" * 16,
            "xoxb-####-####-" + "*" * 24,
            "eyJ" + ".".join(["*" * 18] * 3),
        ),
        (),
    ),
    "password": (
        (
            "password=",
            "Password: ",
            "DB_PASSWD=",
            "pwd = ",
            "Passwort: ",
            "contraseña: ",
        ),
        (),
        ("??????#???!", "^?????##", "**#*********", "???_^???@#", "######"),
    ),
    "address": (
        ("lives at ", "address: ", "ship to ", "Anschrift: ", "habite au ", "vive en "),
        (
            "## ^???? Street",
            "### ^??? ^????? Ave",
            "#, rue de la ^????",
            "^????straße ##",
            "Calle ^????? #",
        ),
        ("1### ^??? Street", "20## ^????? Road"),
    ),
}

# The kind assigned to negative (non-PII) examples.
NON_PII = ""

NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "as in ",
    "see: ",
    "und die ",
    "avec une ",
    "de los ",
    "it was\n",
    'named "',
)
NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "version ",
    "ISBN ",
    "commit ",
    "checksum: ",
    "serial ",
    "part ",
)
NON_PII_FORMATS = (
    *(
        "##",
        "###",
        "19##",
        "######",
        "19##-20##",
        "##-##",
        "#.#.##",
        "#.##.####",
        "#.#######",
        "###.###",
    ),
    *(
        "978-#-###-#####-#",
        "1#:3#:4#",
        "## ## ## ##",
        "# ### ###",
        "#.###.###",
        "# # # # # # # #",
        "9##.#.##.###",
    ),
    *(
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
        "??????-????-???????-20##",
        "+#.##",
        "20##-0#-1# 1#:3#",
    ),
    *(
        "/???/?????/??????/????#/???",
        "org/????/20##/??????/^??????",
        "sk-?????-??????-????-???",
    ),
    *(
        " ".join([number_template] * 16)
        for number_template in ("#", "##", "###", "#.#")
    ),
)
SUFFIXES = (".", " and so on.", ", they said", '" next', "\n", "", " oder so", " de la")
AMOUNT_FORMATS = ("### ### ###", "###.###.###", "##########", "## ### ###")
UNIT_SUFFIXES = (" EUR", " bytes", " people", " km")

# Plain words count as passwords when assigned or quoted, but not in running prose. Placeholder values never do.
PASSWORD_CASES = (
    (("password=", "PWD="), "????????", ("", "\n", " next"), "password"),
    (('password = "', '"password": "'), "???????", ('"', '", '), "password"),
    (('passphrase: "', 'password="'), "????? ???? ??????", ('"', '"\n'), "password"),
    (("password: ", "Passwort: "), "???????", SUFFIXES, NON_PII),
    (("your password: ", "mot de passe : "), "^????", SUFFIXES, NON_PII),
    (("password=", "password: "), "${^^_^^^^}", ("", "\n", " next"), NON_PII),
    (('password="', '"password": "'), "<????????>", ('"', '", '), NON_PII),
)


def made_up_examples(
    spark: SparkSession, per_case: int = 24, seed: int = 0
) -> DataFrame:
    """Generate ``per_case`` sentences for each template and context type, as ``text`` and its PII ``spans``."""
    prefixes, templates, suffixes, kinds = zip(*_build_cases())
    case_index = (F.col("id") % len(templates)).cast("int")

    def random_index(count: Column, *salt: Column) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed), *salt), count).cast("int")

    def get_case_value(values: Iterable[str]) -> Column:
        return F.split(F.lit("\t".join(values)), "\t")[case_index]

    def random_choice(choices: Iterable[tuple[str, ...]], salt: str) -> Column:
        options = F.split(get_case_value(map("|".join, choices)), r"\|")
        return options[random_index(F.size(options), F.lit(salt))]

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.try_element_at(
            F.map_from_arrays(F.lit(list(ALPHABETS)), F.lit(list(ALPHABETS.values()))),
            char,
        )
        return F.coalesce(
            F.substring(alphabet, random_index(F.length(alphabet), position) + 1, 1),
            char,
        )

    parts_df = spark.range(0, per_case * len(templates), numPartitions=1).select(
        random_choice(prefixes, "lead-in").alias("lead_in"),
        F.array_join(
            F.transform(F.split(get_case_value(templates), ""), fill_placeholder), ""
        ).alias("value"),
        random_choice(suffixes, "ending").alias("ending"),
        get_case_value(kinds).alias("kind"),
    )
    start = F.length("lead_in")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.when(F.col("kind") != NON_PII, F.array(span)).otherwise(F.array())
    return parts_df.select(
        F.concat("lead_in", "value", "ending").alias("text"), spans.alias("spans")
    )


def _build_cases() -> list[tuple[tuple[str, ...], str, tuple[str, ...], str]]:
    """Return a (prefixes, template, suffixes, kind) tuple for each case."""
    cases = list(PASSWORD_CASES)
    for kind, (prefixes, unambiguous, ambiguous) in KINDS.items():
        for template in unambiguous + ambiguous:
            # Passwords can contain punctuation, so only whitespace terminates them.
            cases.append(
                (
                    prefixes,
                    template,
                    (" and so on.", "\n", "") if kind == "password" else SUFFIXES,
                    kind,
                )
            )
            cases.append(
                (
                    NEUTRAL_PREFIXES,
                    template,
                    SUFFIXES,
                    kind if template in unambiguous else NON_PII,
                )
            )
            if kind not in ("mailbox", "token"):
                cases.append((NON_PII_PREFIXES, template, SUFFIXES, NON_PII))
    cases += [
        (NEUTRAL_PREFIXES + NON_PII_PREFIXES[:3], template, SUFFIXES, NON_PII)
        for template in NON_PII_FORMATS
    ]
    return cases + [
        (NEUTRAL_PREFIXES, template, UNIT_SUFFIXES, NON_PII)
        for template in AMOUNT_FORMATS
    ]

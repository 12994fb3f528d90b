"""PII detection rules: regex patterns that extract candidate spans, and the labelers that vote on them.

Conditions are Spark SQL over a span's ``value``, its ``digits``, and the lower-case text ``before`` and ``after`` it.
Patterns use possessive quantifiers and match only from the start of a character run, so they take linear time and avoid
stack overflows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from quotemill.functions.sql import literal

# Gazetteers, each a list of lower-case words or prefixes.
TOP_LEVEL_DOMAINS = "com org net edu gov info io co me eu uk us ca au de at ch fr be es mx it nl pl br in jp cn ru"
FILE_EXTENSIONS = "png jpg jpeg gif svg webp js css html py txt pdf"
CARD_ISSUER_PREFIXES = "22 23 24 25 26 27 34 35 36 37 4 51 52 53 54 55 6011 62 65"
DIALLING_CODES = "1 20 27 30 31 32 33 34 35 36 39 40 41 42 43 44 45 46 47 48 49 52 54 55 61 64 65 7 81 82 86 90 91 97"
IBAN_COUNTRIES = "at be bg ch cy cz de dk ee es fi fr gb gr hr hu ie is it li lt lu lv mt nl no pl pt ro se si sk tr"
PLACEHOLDERS = "changeme example false none null password placeholder redacted required secret string true undefined"
STREET_SUFFIXES = (
    "street st avenue ave road rd lane ln drive boulevard blvd court place square way"
)
GIVEN_NAMES = """ahmed alejandro alice ana andrea andreas andrew anna anne anthony antoine antonio barbara bob camille
    carlos carmen catherine charles christopher claire claudia daniel david diego elena elizabeth emily emma fatima
    francisco françois george hannah hans helen isabel isabelle jacques james jane javier jean jennifer jessica john
    jorge joseph josé juan julia julie jürgen karen karl klaus laura linda lisa louis lucía luis lukas manuel margaret
    maria marie marta martin mary maría matthew michael michel miguel mohammed monika nancy nathalie nicolas olivia
    pablo patricia paul pedro peter petra philippe pierre priya richard robert sabine sarah sophie stefan steven susan
    thomas ursula wei william wolfgang"""
FAMILY_NAMES = """anderson becker bernard brown chen clark davis doe dubois dupont durand fernández fischer garcia
    garcía gonzález harris hernández hoffmann jackson johnson jones khan kim kumar lee lefebvre leroy lewis lópez martin
    martínez meyer miller moore moreau müller nguyen patel petit pérez robinson rodríguez schmidt schneider schulz singh
    smith sánchez taylor thompson wagner walker wang weber williams wilson zhang"""
NON_PERSON_WORDS = """airport avenue bank center church city college company corporation county foundation group hospital
    hotel inc institute island lake licence license ltd museum park prize public river road school states street
    university"""
HONORIFICS = "mr mrs ms miss dr prof herr frau mme monsieur madame sr sra señor señora"
SENTENCE_STARTERS = "a an and ask but by call contact dear email for from hello hi if in meet on please thanks the to when with"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _rlike(column: str, pattern: str) -> str:
    return f"{column} RLIKE {literal(pattern)}"


def _contains_any_word(column: str, words: str) -> str:
    return _rlike(column, rf"(?iu)(?<!\p{{L}}){_any_of(words)}(?!\p{{L}})")


_DIGIT_FROM_RIGHT = "(ascii(substr(digits, -place, 1)) - 48)"
_LUHN_TERM = f"IF(place % 2 = 1, {_DIGIT_FROM_RIGHT}, 2 * {_DIGIT_FROM_RIGHT} - IF({_DIGIT_FROM_RIGHT} > 4, 9, 0))"
_LUHN_SUM = (
    f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {_LUHN_TERM})"
)
IS_CARD = f"IF(length(digits) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)"
IS_IP = (
    "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))"
)
IS_PHONE = "length(digits) BETWEEN 9 AND 15"
IS_IBAN = (
    "aggregate(regexp_extract_all(substr(value, 5) || left(value, 4), '[0-9A-Z]', 0), 0,"
    " (rest, sign) -> (rest * IF(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97) = 1"
)

NON_PII_NUMBER_CUES = _contains_any_word(
    "before",
    "order invoice tracking serial isbn sku part ticket version build release section",
)
MAIL_CUES = _contains_any_word(
    "before", "email mail contact write reach kontakt courriel correo"
)
PHONE_CUES = _contains_any_word(
    "before",
    "phone tel telephone mobile cell call fax telefon téléphone teléfono móvil",
)
HOST_CUES = _contains_any_word("before", "ip ipv4 ipv6 address host client from login")


class VoteRule(NamedTuple):
    """SQL conditions for a positive or negative vote. ``against`` takes precedence; if neither holds, it abstains."""

    in_favour: str = "false"
    against: str = "false"

    def sql(self) -> str:
        return (
            f"CASE WHEN {self.against} THEN -1 WHEN {self.in_favour} THEN 1 ELSE 0 END"
        )


def _binary_vote(condition: str) -> VoteRule:
    return VoteRule("true", f"NOT ({condition})")


LABELERS = ("regex", "validity", "gazetteer", "context")


@dataclass(frozen=True)
class SpanDetector:
    """Extracts the leftmost matches of ``pattern`` as candidate spans of type ``kind``.

    Only texts that pass the ``needs`` prefilter are scanned. A span that satisfies ``base`` is classified as PII
    regardless of the votes.
    """

    name: str
    kind: str
    pattern: str
    needs: str
    base: str = "false"
    regex: VoteRule = VoteRule()
    validity: VoteRule = VoteRule()
    gazetteer: VoteRule = VoteRule()
    context: VoteRule = VoteRule()


_DOMAIN_VOTE = VoteRule(
    _rlike("value", rf"(?i)\W{_any_of(TOP_LEVEL_DOMAINS)}$"),
    _rlike("value", rf"(?i)\W{_any_of(FILE_EXTENSIONS)}$"),
)
_OBFUSCATED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot )"
_SECRET_ASSIGNMENT = r"""(?:password|passwd|pwd|passwort|secret|token|api_key|apikey)["']? ?[=:] ?["']?"""

DETECTORS = (
    SpanDetector(
        "email",
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        base="true",
        regex=_binary_vote(_rlike("value", r"^\w[^@]{0,63}@.*\.[A-Za-z]{2,}$")),
        gazetteer=_DOMAIN_VOTE,
        context=VoteRule(MAIL_CUES),
    ),
    SpanDetector(
        "ipv4",
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="has_digit",
        base=IS_IP,
        regex=_binary_vote(_rlike("value", r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}")),
        validity=_binary_vote(IS_IP),
        context=VoteRule(HOST_CUES, NON_PII_NUMBER_CUES),
    ),
    SpanDetector(
        "card",
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs=f"has_digit AND {_rlike('text', '[0-9](?:[ -]?[0-9]){12}')}",
        base=IS_CARD,
        regex=VoteRule(
            _rlike("value", r"^[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4}"),
            "length(digits) NOT BETWEEN 13 AND 19",
        ),
        validity=_binary_vote(IS_CARD),
        gazetteer=_binary_vote(
            _rlike("digits", rf"^(?=.{{13,19}}$){_any_of(CARD_ISSUER_PREFIXES)}")
        ),
        context=VoteRule(
            _contains_any_word(
                "before", "card visa mastercard amex karte kreditkarte carte tarjeta"
            ),
            NON_PII_NUMBER_CUES,
        ),
    ),
    SpanDetector(
        "international_phone",
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="has_digit",
        base=IS_PHONE,
        validity=_binary_vote(IS_PHONE),
        gazetteer=_binary_vote(_rlike("digits", rf"^{_any_of(DIALLING_CODES)}.{{6}}")),
        context=VoteRule(PHONE_CUES, NON_PII_NUMBER_CUES),
    ),
    SpanDetector(
        "spelled_email",
        "email",
        r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++"
        rf"(?: ?[\[({{]at[\])}}] ?| at (?=[a-z0-9-]++{_OBFUSCATED_DOT}))[a-z0-9-]++(?:(?:\.|{_OBFUSCATED_DOT})[a-z0-9-]++)++",
        needs=_rlike("text", r"[tT][\])}]| (?:dot|DOT) "),
        regex=VoteRule(_rlike("value", r"(?i)[\[({]at|^[^ ]*[._0-9]")),
        gazetteer=_binary_vote(_DOMAIN_VOTE.in_favour),
        context=VoteRule(MAIL_CUES),
    ),
    SpanDetector(
        "ipv6",
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        needs="has_digit AND contains(text, ':')",
        validity=_binary_vote(
            _rlike("value", r"^(?:\w++:){7}\w++$|^(?:\w++:)++(?::\w++)++$")
        ),
        gazetteer=_binary_vote(_rlike("value", r"^[23]\w{3}:")),
        context=VoteRule(HOST_CUES),
    ),
    SpanDetector(
        "national_phone",
        "phone",
        r"(?=[(0-9])(?<![\w+.-])(?:(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}"
        r"|0[1-9](?:[ .][0-9]{2}){4})(?![ .-]?[0-9])",
        needs="has_digit",
        regex=VoteRule(
            _rlike(
                "value",
                r"^\([0-9]+\)|^[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}$|^0[1-9](?:[ .][0-9]{2}){4}",
            )
        ),
        validity=VoteRule(against="length(digits) NOT BETWEEN 9 AND 12"),
        context=VoteRule(
            PHONE_CUES, f"{NON_PII_NUMBER_CUES} OR {_rlike('before', '[0-9]{3} $')}"
        ),
    ),
    SpanDetector(
        "social_security_number",
        "ssn",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="has_digit",
        validity=_binary_vote(_rlike("value", r"^(?!000|666|9)...-(?!00)..-(?!0000)")),
        context=VoteRule(
            _contains_any_word("before", "ssn social security"), NON_PII_NUMBER_CUES
        ),
    ),
    SpanDetector(
        "iban",
        "iban",
        r"(?=[A-Z])(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs="has_digit",
        validity=_binary_vote(IS_IBAN),
        gazetteer=_binary_vote(_rlike("value", f"(?i)^{_any_of(IBAN_COUNTRIES)}")),
        context=VoteRule(
            _contains_any_word("before", "iban account konto compte cuenta"),
            NON_PII_NUMBER_CUES,
        ),
    ),
    SpanDetector(
        "birth_date",
        "birthdate",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![\w/-])",
        needs="has_digit",
        validity=VoteRule(against=f"NOT {_rlike('value', '(?:19|20)[0-9]{2}')}"),
        context=VoteRule(
            _contains_any_word(
                "before",
                "born birth birthday dob geboren geburtsdatum naissance nacimiento",
            )
        ),
    ),
    SpanDetector(
        "street_address",
        "address",
        rf"(?=[0-9])(?<![\w.,-])[0-9]{{1,5}}+(?: \p{{Lu}}\p{{Ll}}++){{1,3}}? (?=[A-Z])(?i:{_any_of(STREET_SUFFIXES)})\b",
        needs="has_digit",
        gazetteer=VoteRule(_rlike("value", r" \w{4,}$")),
        context=VoteRule(
            f"{_contains_any_word('before', 'address live lives living home')} OR {_rlike('after', ',.* [0-9]{5}')}"
        ),
    ),
    SpanDetector(
        "person_name",
        "name",
        rf"\p{{Lu}}(?<![\p{{L}}-].)(?:(?<=\b(?iu:{_any_of(HONORIFICS)})\.? .)\p{{Ll}}++(?! \p{{Lu}})"
        rf"|\p{{Ll}}++(?= \p{{Lu}})(?<!\b(?iu:{_any_of(f'{SENTENCE_STARTERS} {HONORIFICS}')}))"
        r"(?: \p{Lu}\.)?(?:[ -]\p{Lu}\p{Ll}++){1,3}+)",
        needs="true",
        regex=VoteRule(_rlike("value", r" \p{Lu}\. ")),
        validity=VoteRule(
            _contains_any_word("value", FAMILY_NAMES),
            _contains_any_word("value", NON_PERSON_WORDS),
        ),
        gazetteer=VoteRule(_rlike("value", rf"(?iu)^{_any_of(GIVEN_NAMES)} ")),
        context=VoteRule(
            _rlike(
                "before",
                rf"\b(?:{_any_of(HONORIFICS)}\.?|dear|name is|name:|signed,?|regards,)\s$",
            )
        ),
    ),
    SpanDetector(
        "credential",
        "credential",
        r"(?<!\w)(?:(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)|(?:gh[opsu]_|xox[abp]-|sk-)[\w-]{20,}+"
        rf"""|(?<=[=:"']|[=:] )(?<=(?i:{_SECRET_ASSIGNMENT}))[^\s"',;]{{6,}}+)""",
        needs=f"contains(text, '=') OR contains(text, ':') OR {_rlike('text', 'A[KS]IA|gh._|xox.-|sk-')}",
        regex=VoteRule(
            _rlike("value", r"^(?:A[KS]IA|(?=.*[0-9])(?=.*[A-Za-z]))"),
            _rlike("value", r"[<>{}()\[\]]"),
        ),
        gazetteer=VoteRule(
            _rlike("value", r"^(?:A[KS]IA|gh._|xox.-|sk-)"),
            _contains_any_word("value", PLACEHOLDERS),
        ),
        context=VoteRule(_rlike("before", r"""(?:=|[=:] ?["'])$""")),
    ),
)

# Span features that the final classifier uses in addition to the votes.
SPAN_FEATURES = {
    "touches_word": f"{_rlike('before', r'[\p{L}\p{N}]\z')} OR {_rlike('after', r'^[\p{L}\p{N}]')}",
    "follows_label": _rlike("before", r"""[:=] ?["']?\z"""),
    "is_long": "length(value) > 20",
    "has_gaps": _rlike("value", r"[ -]"),
    "is_monotonous": _rlike("value", r"(\w)\1{4}"),
}

"""Generate labelled PII examples by inserting synthetic mentions into passages from an unannotated corpus.

Each example introduces an entity with a cue phrase and may repeat it without one. Non-PII capitalised words and
numbers are inserted the same way as negatives, so only the cue and the skip edges distinguish them.
"""

import random
import re
import string

# Common given names in English, German, French and Spanish that are not also ordinary words.
GIVEN_NAMES = """
    Alice Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma
    Fatima Francisco Hans Isabel James Jane Javier Jennifer Jessica John Jorge Joseph Juan Julia Jürgen Karen Klaus
    Laura Linda Lucía Luis Manuel Maria Marie Mary Matthew Michael Mohammed Monika Nathalie Nicolas Olivia Patricia
    Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
# Cue phrases for each entity kind; {} is the placeholder for the mention.
CUE_TEMPLATES = {
    "name": """
        Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Mr {}|Prof. {}|Dear {},|my name is {}|Name: {}|contact {}|signed by {}|{} wrote
        |{} said|Herr {}|Frau {}|ich heiße {}|Monsieur {}|Madame {}|je m'appelle {}|Sr. {}|Sra. {}|me llamo {}""",
    "number": """
        account {}|account number {}|account number is {}|passport {}|SSN: {}|IBAN {}|card {}|card number {}|call {}
        |phone: {}|Tel. {}|Konto {}|compte {}|cuenta {}|DNI {}""",
    "secret": """
        token = "{}"|TOKEN={}|api_key = '{}'|API key: {}|secret: {}|password: {}|password is {}
        |Bearer {}|Passwort: {}""",
}
# Templates for hard negatives: non-PII values in the same format as each entity kind.
NEGATIVE_TEMPLATES = {
    "name": "{}|{}.|in {}|the {}|under the {} License|the name of {}|by {}|is {}|von {}|de {}|contact. {}|dear. {}",
    "number": "{}|{}|version {}|order {}|order number {}|ISBN {}|is {}|in {}|{} items",
    "secret": '{}|{}|commit {}|checksum: {}|id = "{}"|is {}',
}
_NUMBER_FORMATS = "###-##-#### ######### ################ ###-###-#### ########@ @@#################### @########".split()
WORDS_PER_PASSAGE = 60


def make_examples(
    corpus_texts: list[str], n_examples: int, seed: int
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Generate texts with their (kind, start, end) spans. Corpus words that might be PII are filtered out."""
    rng = random.Random(seed)
    words = [
        word
        for text in corpus_texts
        for word in text.split()
        if not re.search(r"@|\d.*\d.*\d", word[:200])
    ]
    words = words or ["and", "so", "on."]
    examples = []
    for example_index in range(n_examples):
        start, apply_case = (
            example_index * WORDS_PER_PASSAGE,
            rng.choices([str, str.title, str.upper], [96, 2, 2])[0],
        )
        parts = [
            (apply_case(words[pos % len(words)]), None, "")
            for pos in range(start, start + WORDS_PER_PASSAGE)
        ]
        for templates in (CUE_TEMPLATES, NEGATIVE_TEMPLATES):
            kind = rng.choice(["name", *CUE_TEMPLATES])
            for template, mention in _generate_mentions(rng, kind, templates):
                parts.insert(
                    rng.randrange(len(parts) + 1),
                    (template, kind if templates is CUE_TEMPLATES else None, mention),
                )
        examples.append(_join_with_spans(parts))
    return examples


def _generate_mentions(
    rng: random.Random, kind: str, templates: dict[str, str]
) -> list[tuple[str, str]]:
    template = rng.choice(templates[kind].split("|")).strip()
    if kind == "name":
        short_form = (
            _generate_synthetic_word(rng).upper()
            if rng.random() < 0.15
            else _generate_synthetic_word(rng)
        )
        given_name = rng.choice(
            [
                "",
                _generate_synthetic_word(rng),
                rng.choice(GIVEN_NAMES) if templates is CUE_TEMPLATES else short_form,
            ]
        )
        full_form = f"{given_name} {short_form}".strip()
        if given_name in GIVEN_NAMES and rng.random() < 0.5:
            template = "{}"
    elif kind == "number":
        charset = {"#": string.digits, "@": string.ascii_uppercase}
        full_form = short_form = "".join(
            rng.choice(charset.get(char, char)) for char in rng.choice(_NUMBER_FORMATS)
        )
    else:
        charset = rng.choice(
            [
                "0123456789abcdef",
                "0123456789ABCDEF",
                string.ascii_letters + string.digits,
            ]
        )
        full_form = short_form = "".join(
            rng.choices(charset, k=rng.randrange(9, 48))
        ) + rng.choice(string.digits)
    repeats = [
        short_form.upper() if rng.random() < 0.15 else short_form
        for _ in range(rng.choice([0, 0, 1, 2, 4]))
    ]
    return [
        (template, full_form),
        *((rng.choice(["{}", "{}", "{},", "{}."]), repeat) for repeat in repeats),
    ]


def _generate_synthetic_word(rng: random.Random) -> str:
    letters = [
        rng.choice("aeiou" if pos % 2 else "bdfghklmnprstvz")
        for pos in range(rng.randrange(3, 12))
    ]
    return "".join(letters).capitalize()


def _join_with_spans(
    parts: list[tuple[str, str | None, str]],
) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for template, kind, mention in parts:
        if kind:
            start = len(text) + template.index("{}")
            spans.append((kind, start, start + len(mention)))
        text += (template.format(mention) if mention else template) + " "
    return text, spans

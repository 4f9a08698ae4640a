"""Generate training examples for the entity tagger by inserting synthetic entities into real text.

Corpora rarely include entity labels. The templates below introduce a name, an address or a secret
in English, German, French and Spanish. Negative templates look similar but contain no entity.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from eventwarden.llm.spans import Span

Example = tuple[str, list[Span]]

NAME_TEMPLATES = (
    *(
        "Mr {}",
        "Mr. {}",
        "Mrs {}",
        "Mrs. {}",
        "Ms {}",
        "Ms. {}",
        "Dr {}",
        "Dr. {}",
        "Prof. {}",
    ),
    *(
        "Dear {},",
        "my name is {}",
        "Name: {}",
        "signed by {}",
        "written by {}",
        "Regards, {}",
    ),
    *("Herr {}", "Herrn {}", "Frau {}", "mein Name ist {}"),
    *("Monsieur {}", "Madame {}", "Mme {}", "je m'appelle {}"),
    *("Señor {}", "Señora {}", "Sr. {}", "Sra. {}", "me llamo {}"),
)
SECRET_TEMPLATES = (
    *(
        'token = "{}"',
        "token={}",
        "token: {}",
        'api_key = "{}"',
        "API key: {}",
        "apikey={}",
    ),
    *('secret = "{}"', "secret: {}", 'password = "{}"', "password: {}", "Bearer {}"),
    *(
        'TOKEN = "{}"',
        "SECRET={}",
        "API_KEY={}",
        "PASSWORD={}",
        "Token: {}",
        "Password: {}",
    ),
)
# Access key prefixes of widely used services. These keys are identifiable without context.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "xoxb-")
ADDRESS_TEMPLATES = (
    *("{number} {word} Street", "{number} {word} Road", "{number} {word} Avenue"),
    *("{number} {word} Lane", "{word} Straße {number}", "{word} Weg {number}"),
    *("{number} rue {word}", "{number} boulevard {word}", "Calle {word} {number}"),
)
NEGATIVE_TEMPLATES = (
    *(
        "{word}",
        "{word} {word}",
        "the {word} {word} {word}",
        "it is {word}",
        "es ist {word}",
    ),
    *("made by {word}", "{word} {number}", "{number} {word}", "{number} {word} {word}"),
    *(
        "{word} {word} {number}",
        "{word} {word}, {word} {number}.{number}",
        "{word}: {word}",
    ),
    *(
        "commit {code}",
        'checksum = "{code}"',
        "{code}",
        "{number}",
        "the password is wrong",
    ),
    *("a token of", "my name is not", "dear to", "the road", "is {word} {word}"),
    *(
        "{word}. {word}. {word}",
        "by. {word}. {word}",
        "{word}.\n{word}",
        "{word}, {word}",
    ),
)
SECRET_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_letters + string.digits,
)

Phrase = list[tuple[str, str | None]]


def _random_word(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 5))
    letters = "".join(
        rng.choice("bcdfghklmnprtvwz") + rng.choice("aeiou") for _ in syllables
    )
    return letters[rng.randint(0, 1) :].capitalize()


def _random_code(rng: random.Random) -> str:
    return (
        "".join(
            rng.choices(rng.choice(SECRET_ALPHABETS), k=rng.choice((10, 20, 32, 40)))
        )
        + "7"
    )


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "word": _random_word,
        "code": _random_code,
        "number": lambda rng: str(rng.randint(1, 150)),
    }
    return re.sub(r"\{(\w+)\}", lambda match: generators[match[1]](rng), template)


def _make_entity_phrase(
    templates: Sequence[str], entity: str, kind: str, rng: random.Random
) -> Phrase:
    prefix, suffix = rng.choice(templates).split("{}")
    return [(prefix, None), (entity, kind), (suffix, None)]


def _generate_phrases(
    rng: random.Random, background_words: Sequence[str]
) -> list[Phrase]:
    """Generate entity phrases and hard negatives for one example.

    A name appears once with a context cue and may then repeat without one, as negatives do, so
    only a skip edge can distinguish them.
    """
    phrases = [
        [(_fill_template(rng.choice(NEGATIVE_TEMPLATES), rng), None)]
    ] * rng.randint(1, 3)
    # Use a common word in place of a title so the model learns the title itself, not its shape.
    common_word = (
        min(rng.sample(background_words, 3), key=len)
        .strip(string.punctuation)
        .capitalize()
    )
    phrases.append(
        [(f"{common_word}{rng.choice(('.', '.', ':', ''))} {_random_word(rng)}", None)]
    )
    repeated_words = " ".join(
        [rng.choice((_random_word(rng), _random_word(rng), common_word))]
        * rng.choice((1, 1, 1, 3, 9))
    )
    phrases += [[(repeated_words, None)]] * rng.randint(0, 3)
    if rng.random() < 0.8:
        name_parts = [_random_word(rng) for _ in range(rng.choice((1, 2, 2)))]
        phrases.append(
            _make_entity_phrase(NAME_TEMPLATES, " ".join(name_parts), "name", rng)
        )
        for _ in range(rng.randint(0, 2)):
            phrases.append([(rng.choice([*name_parts, " ".join(name_parts)]), "name")])
    if rng.random() < 0.3:
        phrases.append(
            _make_entity_phrase(
                SECRET_TEMPLATES, code := _random_code(rng), "secret", rng
            )
        )
        phrases += [[(code, "secret")]] * rng.randint(0, 1)
    if rng.random() < 0.1:
        phrases.append(
            [
                (
                    rng.choice(KEY_PREFIXES) + _random_code(rng) + _random_code(rng),
                    "secret",
                )
            ]
        )
    if rng.random() < 0.3:
        phrases += [
            [(_fill_template(rng.choice(ADDRESS_TEMPLATES), rng), "address")]
        ] * rng.choice((1, 1, 2))
    return phrases


def generate_synthetic_examples(
    backgrounds: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` (text, spans) examples by inserting phrases into the background texts."""
    rng = random.Random(seed)
    examples = []
    for i in range(count):
        words = backgrounds[i % len(backgrounds)].split(" ") if backgrounds else []
        while len(words) < 20:
            words.append(_random_word(rng).lower() + rng.choice(("", "", ",", ".")))
        phrases = _generate_phrases(rng, words)
        insertions = dict(
            zip(rng.sample(range(len(words)), len(phrases)), phrases, strict=True)
        )
        text, spans = "", []
        for position, word in enumerate(words):
            for segment, kind in insertions.get(position, ()):
                if kind:
                    spans.append(Span(kind, len(text), len(text) + len(segment)))
                text += segment
            text += f" {word} " if position in insertions else f"{word} "
        examples.append((text, spans))
    return examples

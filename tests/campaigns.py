"""Small test campaigns. All customers, offers and events are synthetic."""

import random
from pathlib import Path

from tests.support import write_table

Tables = dict[str, list[tuple]]

OFFERS = [
    ("bogo5", "bogo", 5, 5, 6.5, ["email", "mobile"]),
    ("disc10", "discount", 10, 3, 9.0, ["mobile", "social"]),
    ("news", "informational", 0, 0, 2.0, ["social"]),
    ("unsent", "bogo", 12, 12, 4.0, []),
]


def write(directory: Path, tables: Tables) -> str:
    """Write the tables to an input directory and return its path."""
    for name, rows in tables.items():
        write_table(directory, name, rows)
    return str(directory)


def received(person: str, offer: str, hour: int, batch: int = 1) -> tuple:
    return person, "offer received", hour, {"offer_id": offer}, batch


def viewed(person: str, offer: str, hour: int, batch: int = 1) -> tuple:
    return person, "offer viewed", hour, {"promo": offer}, batch


def completed(person: str, offer: str, hour: int, batch: int = 1) -> tuple:
    return person, "offer completed", hour, {"offer_id": offer, "reward": "99"}, batch


def bought(person: str, amount: str, hour: int, batch: int = 1) -> tuple:
    return person, "transaction", hour, {"amount": amount}, batch


def make_example_campaign() -> Tables:
    """Build a seven-customer campaign whose marts and features can be verified by hand."""
    events = [
        # Happy path.
        received("c1", "bogo5", 0),
        viewed("c1", "bogo5", 6),
        bought("c1", "12.00", 12),
        completed("c1", "bogo5", 12),
        bought("c1", "3.00", 60),
        # One purchase completes two offers, one of which is viewed only after completion.
        received("c2", "bogo5", 0),
        received("c2", "disc10", 0),
        viewed("c2", "disc10", 6),
        bought("c2", "20.00", 24),
        completed("c2", "bogo5", 24),
        completed("c2", "disc10", 24),
        viewed("c2", "bogo5", 30),
        # Attribution to the latest receipt, with cumulative spend and a duplicate completion.
        received("c3", "disc10", 0),
        viewed("c3", "disc10", 6),
        bought("c3", "6.00", 100),
        received("c3", "disc10", 168),
        bought("c3", "5.00", 180),
        completed("c3", "disc10", 180),
        completed("c3", "disc10", 180),
        # Two views, one in the same hour as the purchase.
        received("c4", "bogo5", 168),
        viewed("c4", "bogo5", 170),
        viewed("c4", "bogo5", 174),
        bought("c4", "8.00", 174),
        completed("c4", "bogo5", 174),
        # Missing receipt event.
        viewed("c5", "bogo5", 18),
        bought("c5", "9.00", 30),
        completed("c5", "bogo5", 30),
        # Informational offer, which cannot be completed.
        received("c6", "news", 336),
        viewed("c6", "news", 340),
    ]
    profiles = [(f"c{n}", "F", 20 + n, 20200100 + n, 1000.0 * n) for n in range(1, 8)]
    return {"offers": OFFERS, "profiles": profiles, "campaign_events": events}


def make_messy_campaign(seed: int = 7) -> Tables:
    """Build a dense random campaign with ties, duplicates, nulls, late rows, odd text and a hot key."""
    rng = random.Random(seed)
    offers = [
        ("a", "bogo", 5, 5, 0.25, ["web", "web", "sms"]),
        ("b", "discount", 10, 2, 0.52, ["email", None, "Mobile"]),
        ("b-twin", "discount", 10, 2, 0.5, ["social", "mobile"]),
        ("instant", "bogo", 3, 1, 0.0, []),
        ('odd, "type"', "Loyalty/x=1", 7, 0, 1.0, [""]),
        ("no-offer", "bogo", 2, 9, 2.0, ["web"]),
        ("news", "informational", 0, 0, 1.0, ["email"]),
        ("unsent", "discount", 20, 5, 10.0, ["post"]),
    ]
    members = [f"m{n}" for n in range(36)] + [
        "",
        " padded ",
        'quo"te,\nline',
        "é😀",
        "kiosk",
    ]
    profiles = [
        (
            person,
            rng.choice(["F", "M", "O", "f", "", None]),
            rng.choice([18, 30, 30, 30, 44, 61, 118, None]),
            rng.choice(
                [20200229, 20230229, 0, 2021011, None, 20220101 + rng.randrange(28)]
            ),
            rng.choice([None, 50000.0, rng.randrange(30000, 90000) + 0.5]),
        )
        for person in [*members, "silent"]
    ]
    sent_offer_ids = [offer[0] for offer in offers[:-1]] + ["withdrawn"]
    amounts = [
        "5",
        "5.0",
        "4.99",
        "10.00",
        "0",
        "007.5",
        "999999999.99",
        "2.5",
        "12.34",
    ]
    invalid_amounts = [
        "n/a",
        "-3.25",
        "1e3",
        "4,50",
        "7.10\n",
        "1234567890",
        "٣",
        "",
        None,
    ]

    def make_random_event() -> tuple:
        person = (
            "kiosk"
            if rng.random() < 1 / 3
            else rng.choice([*members, "stranger", None])
        )
        hour = rng.choice([*range(24), -1, None])
        make_row = rng.choice([received, viewed, completed, bought, bought])
        payload = rng.choice(
            amounts * 5 + invalid_amounts if make_row is bought else sent_offer_ids
        )
        row = make_row(person, payload, hour, rng.randint(1, 3))
        if rng.random() < 0.03:
            return person, rng.choice(["Offer Viewed", "transaction "]), *row[2:]
        if rng.random() < 0.03:
            return *row[:3], rng.choice([None, {}]), row[4]
        return row

    events = [make_random_event() for _ in range(2500)]
    offer_keys = [
        "bogo-5-5-6",
        "discount-2-10-12",
        "Loyalty/x=1-0-7-24",
        "007",
        "",
        "unlisted",
    ]
    features = [
        "age",
        "offer_received_time",
        "num_offer_completed",
        "transaction_amount",
    ]
    predictions = [
        (
            rng.choice(members),
            key,
            rng.choice([0, None] if key == "007" else [0, 1, 1, None, 2]),
            int(rng.random() < 0.3),
            rng.choice([0.5, 0.6, 0.75, 1.0, rng.uniform(0.5, 1)]),
        )
        for key in rng.choices(offer_keys, k=220)
    ]
    return {
        "offers": offers,
        "profiles": profiles,
        "campaign_events": events + events[:150],
        "prediction_log": predictions + predictions[:20],
        "model_specs": [
            (key, index // 2, features) for index, key in enumerate(offer_keys[:-1])
        ],
    }

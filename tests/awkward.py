"""Small input tables full of nulls, duplicates, ties, invalid values and window-boundary times.

All names, addresses, phone numbers and malformed documents here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from parcelloom.sources.consent_files import OPTIN, OPTOUT, ConsentFileLayout

EMAILS = [f"user{n}@mail.example" for n in range(40)] + [
    "zoé@mail.example",
    "zoe@mail.example",
]
INVALID_EMAILS = [
    None,
    "",
    " ",
    "inconnu",
    "a@b",
    "a@@b.c",
    "a@b..c",
    "x" * 260 + "@mail.example",
]
PHONES = [f"06399800{n:02d}" for n in range(1, 90)]
INVALID_PHONES = [None, None, "", "123", "inconnu", "00.00.00.00.00", "0600000000"]
INVALID_PHONES += ["0600-12", "060012"]
POSTAL_CODES = ["75001", "75002", "01100", "13008", " 7500", "@1234", "7", "", None]
COUNTRIES = ["FR", "FR", "FR", "BE", "fr", "", None]
POINT_CODES = ["FR-1", "FR-2", "FR-3", "FR-4", "FR-5", "BE-1", "fr-1", "FR-404", None]
BOUNDARY_TIMESTAMPS = [datetime(year, 10, 31) for year in range(2020, 2025)] + [
    datetime(2023, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 5, 1),
    datetime(2024, 8, 1),
    datetime(2024, 10, 24),
]
OFFSETS = [timedelta(0)] * 3 + [
    timedelta(microseconds=-1),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(minutes=60),
    timedelta(days=-3),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(days=14),
]
MALFORMED_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    "7",
    "gateway error",
    '[{"code":"PEC"}]',
]
FLAGS = [True, True, False, None]


class EdgeCaseTableGenerator:
    """Generates tables from small value pools to force key collisions and timestamp ties."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def pick(self, *values):
        return self._random.choice(values)

    def often(self, value, *rare_values):
        return value if self._random.random() < 0.85 else self.pick(*rare_values)

    def number(self, upper_bound: int) -> int | None:
        return self.often(self._random.randrange(upper_bound), None, 0)

    def time(self) -> datetime:
        return self.pick(*BOUNDARY_TIMESTAMPS) + self.pick(*OFFSETS)

    def email(self, among: int = len(EMAILS)) -> str | None:
        address = self.often(self.pick(*EMAILS[-among:]), EMAILS[-1])
        variant = self.often(address, address.upper(), f" {address} ", f"{address}\t")
        return self.often(variant, *INVALID_EMAILS)

    def phone(self) -> str | None:
        phone = self.pick(*PHONES)
        return self.pick(
            phone, f"{phone[:2]} {phone[2:4]}.{phone[4:]}", *INVALID_PHONES
        )

    def time_text(self) -> str | None:
        ts = self.time()
        text = ts.isoformat()
        valid_text = self.pick(
            text, f"{text}Z", str(ts), f"{ts:%Y-%m-%dT%H:%M:%S.%f}999"
        )
        return self.often(
            valid_text, None, "", text[:10], "2023-02-30T10:00:00", f"{text}+02:00"
        )

    def feed_id(self) -> str | int | None:
        number = self.number(70)
        return self.often(None if number is None else str(number), number, "")

    def document(self, payload: dict) -> str | None:
        def corrupt_fields(value):
            if not isinstance(value, dict):
                return value
            fields = {
                k: corrupt_fields(v)
                for k, v in value.items()
                if self._random.random() < 0.96
            }
            return (
                fields
                if value is payload
                else self.often(fields, fields, None, "n/a", [1])
            )

        text = json.dumps(corrupt_fields(payload), ensure_ascii=self.pick(True, False))
        malformed_json = self.pick(
            text[:-1], text[: len(text) // 2], text + text, text + "}"
        )
        return self.often(text, text, malformed_json, self.pick(*MALFORMED_DOCUMENTS))

    def party(self) -> dict:
        return {
            "email": self.email(),
            "telephone1": self.phone(),
            "telephone2": self.phone(),
            "adresse": {
                "codePostal": self.pick(*POSTAL_CODES),
                "pays": self.pick(*COUNTRIES),
            },
        }

    def announcement(self) -> dict:
        return {
            "idExpedition": self.feed_id(),
            "numeroExpedition": self.often("0001", None, "", 12),
            "codeMarque": self.often("X1", None, ""),
            "codeEnseigne": self.pick("A", "A", "B", "C", "D", "", None),
            "dateAnnonce": self.time_text(),
            "lirem": self.pick(*POINT_CODES),
            "idExpeditionOrigine": self.pick(None, None, None, self.feed_id()),
            "expediteur": self.party(),
            "destinataire": self.party(),
            "livraison": {
                "mode": self.pick("REL", "RET", None),
                "pays": self.pick(*COUNTRIES),
            },
            "extra": self.pick(
                1.5, True, "text", {"deep": {"deeper": {"deepest": [{"a": 1}]}}}
            ),
        }

    def scan(self) -> dict:
        return {
            "code": self.pick("PEC", "PEC", "PEC", "pec", "TRI", "LIV", "", None),
            "date": self.time_text(),
            "expedition": {"idExpedition": self.feed_id()},
            "site": self.pick(*POINT_CODES),
        }

    def feed(self, payload_factory, size: int) -> list[dict]:
        documents = self.with_repeats(
            [self.document(payload_factory()) for _ in range(size)]
        )
        return [
            {"message_id": message_id, "doc": doc, "loaded_at": self.time()}
            for message_id, doc in enumerate(documents)
        ]

    def event(self) -> dict:
        event_type = self.pick(
            "Delivered", "Delivered", "Available", "PickedUp", "Returned", None
        )
        event_time = self.time()
        return {
            "numero_colis": self.number(120),
            "shipping_id": self.number(100),
            "event_type": event_type and f"Parcel{event_type}",
            "evenement": self.pick("ColisLivre", "ColisEnCours", None),
            "status": self.pick("Shipped", "Closed", "Closed", None),
            "event_date": self.often(event_time, None),
            "event_country": self.pick(*COUNTRIES),
            "creation_date": self.pick(self.time(), None),
            "first_event_date": self.often(self.time(), None),
            "delivery_mode": self.pick("PUDO", "PUDO", "APM", "HOME", "apm", None),
            "type_point_retrait": self.pick("REL", "REL", "APM", "DOM", None),
            "pickup_point_code": self.pick(*POINT_CODES),
            "delivery_point_code": self.pick(*POINT_CODES),
            "recipient_email": self.email(),
            "recipient_postal_code": self.pick(*POSTAL_CODES),
            "recipient_country": self.pick(*COUNTRIES),
            "sender_postal_code": self.pick(*POSTAL_CODES),
            "sender_country": self.pick(*COUNTRIES),
            "sender_city": self.pick("Lyon", "", None),
            "loaded_at": event_time + self.pick(*OFFSETS),
        }

    def user(self, user_id: int) -> dict:
        return {
            "id": user_id,
            "title": self.pick("m", "Mme", "", None),
            "last_name": self.pick(
                "Durand", "d'Été", 'Le "Grand", fils', "Two\nlines", "", None
            ),
            "first_name": self.pick("Anne", "Léo", " Paul ", None),
            "email": self.email(),
            "phone": self.phone(),
            "language": self.pick("fr-FR", "fr", "nl", None),
            "is_inactive": self.pick(*FLAGS),
            "business_id": self.pick(None, None, 7),
            "est_pro": self.pick(False, *FLAGS, False),
            "favorite_pickup_code": self.pick(*POINT_CODES),
            "billing_address_id": self.number(50),
            "is_email_optin": self.pick(True, *FLAGS),
        }

    def day_text(self) -> str:
        return self.often(
            f"{self.time():%Y-%m-%d}", "", "2023-02-30", "2023-1-5", " 2023-01-05"
        )

    def lines(self, layout: ConsentFileLayout, records: list[list]) -> list[dict]:
        def format_field(value: str | None) -> str:
            text = value or ""
            quoted = '"' + text.replace('"', '""') + '"'
            return quoted if set(text) & set('",;') else self.often(text, quoted)

        def format_line(values: list) -> str | None:
            fields = self.often(values, values[:1], values[:2], [*values, "more", ""])
            return self.often(
                layout.separator.join(map(format_field, fields)), None, "", " "
            )

        body = self.with_repeats([format_line(values) for values in records])
        files = {"a.csv": [layout.header, *body[::2]], "b.csv": ["wrong", *body[1::2]]}
        return [
            {"file_name": file_name, "line_no": line_no, "line": line}
            for file_name, file_lines in files.items()
            for line_no, line in enumerate(file_lines, 1)
        ]

    def optin(self, record_id: int) -> list:
        name = self.pick("Anne", ' Léo "le grand", fils\t', "#1", "a\\b", None)
        postal_code = self.pick(*POSTAL_CODES)
        source = self.pick("site", "appli", None)
        return [
            f"#{record_id:03d}",
            self.email(),
            name,
            postal_code,
            self.day_text(),
            source,
        ]

    def optout(self) -> list:
        reason = self.pick("effacement", "plainte", "autre; sans detail", None)
        return [self.email(among=14) or " ", self.day_text(), reason]

    def account(self, account_id: int) -> dict:
        return {
            "id_compte": account_id,
            "email": self.email(),
            "origine": self.pick("WEB", "web", "APP", None),
            "estabonneoptinmr": self.pick(*FLAGS),
            "membreactif": self.pick(True, *FLAGS),
            "datepremiercolis": self.often(self.time(), None),
        }

    def invoice_line(self) -> dict:
        return {
            "numero_colis": self.number(130),
            "code_client": self.pick("CANAL_WEB", "PARTENAIRE_Y", "canal_web", None),
            "date_facture": self.often(self.time().date(), None),
            "montant_centimes": self.pick(499, 1299, -499, 0, None),
        }

    def with_repeats(self, rows: list) -> list:
        rows_with_duplicates = rows + self._random.sample(rows, len(rows) // 8)
        self._random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def build(self) -> dict[str, list[dict]]:
        users = [self.user(user_id) for user_id in range(60)]
        senders = [self.pick(*users[:15]) for _ in range(110)]
        shipment_parcel_ids = [self._random.randrange(len(senders)) for _ in range(200)]
        sites = [
            ("1", "PUDO"),
            ("2", "LOCKER"),
            ("3", "PUDO"),
            ("3", "LOCKER"),
            ("3", "LOCKER"),
        ]
        sites += [("4", "HUB"), ("4", "pudo"), ("5", None), (None, "PUDO")]
        return {
            "parcel_events": self.with_repeats([self.event() for _ in range(900)]),
            "announcements": self.feed(self.announcement, 220),
            "tracking_events": self.feed(self.scan, 350),
            "parcels": [
                {
                    "numero_colis": parcel_id,
                    "email_expediteur": self.often(sender["email"], self.email()),
                    "marque": self.pick("X1", "X2", "X2", "x1", "X3", None),
                }
                for parcel_id, sender in enumerate(senders)
            ],
            "billing": self.with_repeats([self.invoice_line() for _ in range(140)]),
            "shipments": [
                {
                    "id_envoi": shipment_id,
                    "id_utilisateur": self.often(
                        senders[parcel_id]["id"], None, 404, 3
                    ),
                    "date_creation": self.often(self.time(), None),
                    "numero_colis": self.often(parcel_id, None),
                }
                for shipment_id, parcel_id in enumerate(shipment_parcel_ids)
            ],
            "web_users": users,
            "addresses": [
                {
                    "id": address_id,
                    "postal_code": self.pick(*POSTAL_CODES),
                    "country_code": self.pick(*COUNTRIES),
                }
                for address_id in range(45)
            ],
            "accounts": [self.account(account_id) for account_id in range(100)],
            "optin_lines": self.lines(
                OPTIN, [self.optin(record_id) for record_id in range(130)]
            ),
            "optout_lines": self.lines(OPTOUT, [self.optout() for _ in range(30)]),
            "pickup_locations": [
                {"country": country, "code": code, "type": site_type}
                for country in ("FR", "BE", None)
                for code, site_type in sites
            ],
        }

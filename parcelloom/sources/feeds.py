"""Parsers for the two JSON feeds: shipment announcements and tracking scans."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelloom.functions.contacts import normalize_phone
from parcelloom.functions.periods import readable_time
from parcelloom.operators.documents import flatten_json, may_contain
from parcelloom.sources.tables import read_table

# Column name -> JSON path for each announcement field used by the jobs.
ANNOUNCEMENT_FIELDS = {
    "marquetech": "codeMarque",
    "numeroexpedition": "numeroExpedition",
    "idfast": "idExpedition",
    "codeenseigne": "codeEnseigne",
    "code_postal_expediteur": "expediteur.adresse.codePostal",
    "pays_expediteur": "expediteur.adresse.pays",
    "email_expediteur": "expediteur.email",
    "expediteur_telephone1": "expediteur.telephone1",
    "expediteur_telephone2": "expediteur.telephone2",
    "code_postal_destinataire": "destinataire.adresse.codePostal",
    "email_destinataire": "destinataire.email",
    "destinataire_telephone1": "destinataire.telephone1",
    "destinataire_telephone2": "destinataire.telephone2",
    "modelivraisoncode": "livraison.mode",
    "pays_livraison": "livraison.pays",
    "dateannonce": "dateAnnonce",
    "point_remise": "lirem",
    "id_origine": "idExpeditionOrigine",
}

# Column name -> JSON path for each tracking scan field used by the jobs.
SCAN_FIELDS = {
    "id_expedition": "expedition.idExpedition",
    "code": "code",
    "scanned_at": "date",
    "site": "site",
}

# An announcement needs all of these fields to represent a valid shipment.
MANDATORY_FIELDS = ("idfast", "numeroexpedition", "marquetech", "dateannonce")

# A shipment's recipient, delivery mode and delivery point.
DELIVERY_FIELDS = ("email_destinataire", "modelivraisoncode", "point_remise")

PARTIES = ("expediteur", "destinataire")
PARTY_PHONES = {
    party: (f"{party}_telephone1", f"{party}_telephone2") for party in PARTIES
}
PICKUP_CODE = "PEC"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw messages of a feed."""
    return read_table(spark, data_dir, name, required=("message_id", "doc"))


def parse_announcements(
    messages: DataFrame,
    fields: Iterable[str] = ANNOUNCEMENT_FIELDS,
    *,
    required: Iterable[str] = (),
    keep_malformed: bool = False,
) -> DataFrame:
    """Add the given announcement fields as columns, dropping messages missing a required field.

    Only these fields are parsed. All are strings except `dateannonce`, which is null if unparseable.
    """
    return flatten_json(
        messages,
        "doc",
        {name: ANNOUNCEMENT_FIELDS[name] for name in (*fields, *required)},
        convert={"dateannonce": readable_time},
        required=required,
        keep_malformed=keep_malformed,
    )


def party_phones(messages: DataFrame) -> DataFrame:
    """Explode announcements into sender and recipient rows with retailer, `role` and normalized phones."""
    party_structs = [
        F.struct(
            F.lit(party).alias("role"),
            normalize_phone(phone1_column).alias("telephone1"),
            normalize_phone(phone2_column).alias("telephone2"),
        )
        for party, (phone1_column, phone2_column) in PARTY_PHONES.items()
    ]
    parsed = parse_announcements(
        messages, chain(["codeenseigne"], *PARTY_PHONES.values())
    )
    return parsed.select("codeenseigne", F.inline(F.array(*party_structs)))


def parse_scans(messages: DataFrame, *, keep_unusable: bool = False) -> DataFrame:
    """Add the scan fields as columns. A usable scan has a shipment id, code and valid timestamp."""
    return flatten_json(
        messages,
        "doc",
        SCAN_FIELDS,
        convert={"scanned_at": readable_time},
        required=() if keep_unusable else ("id_expedition", "code", "scanned_at"),
        keep_malformed=keep_unusable,
    )


def pickup_scans(messages: DataFrame) -> DataFrame:
    """Return the usable scans that record a shipment's pickup by the carrier."""
    candidates = messages.filter(may_contain("doc", PICKUP_CODE))
    return parse_scans(candidates).filter(F.col("code") == PICKUP_CODE)

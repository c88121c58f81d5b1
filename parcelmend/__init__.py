"""parcelmend: reconcile incomplete property-register addresses against an authoritative
address source, as Spark DataFrame operators.

Recent properties whose addresses lack a house number, lot number, road name and location
descriptor are looked up through their land parcels (lots) in the address service. Addresses
that match exactly one authoritative record and pass validation against the register's
vocabularies are updated as a versioned change set; everything else is reported.
"""

from parcelmend.settings import DEFAULT_AS_OF, RunSettings

__all__ = ["DEFAULT_AS_OF", "RunSettings"]

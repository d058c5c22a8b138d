"""Display formatting of customer names, addresses and contacts (native expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """``first + ' ' + last`` as stored."""
    return F.concat(first, F.lit(" "), last)


def address_text(a: Column) -> Column:
    """``'street, city, state zip'``; null for a null address (or a null field)."""
    return F.concat(a.getField("street"), F.lit(", "), a.getField("city"), F.lit(", "),
                    a.getField("state"), F.lit(" "), a.getField("zip"))


def address_complete(a: Column) -> Column:
    """True when the address and all four of its fields are present."""
    return (a.isNotNull() & a.getField("street").isNotNull() & a.getField("city").isNotNull()
            & a.getField("state").isNotNull() & a.getField("zip").isNotNull())


def contact_text(c: Column) -> Column:
    """``'TYPE: value (Primary: flag)'``."""
    return F.concat(F.upper(c.getField("type")), F.lit(": "), c.getField("value"),
                    F.lit(" (Primary: "), c.getField("is_primary"), F.lit(")"))


def contacts_text(contacts: Column) -> Column:
    """Contacts formatted and joined with ``'; '`` in list order; ``''`` for an empty list."""
    return F.array_join(F.transform(F.coalesce(contacts, F.array()), contact_text), "; ")


def addresses_text(addresses: Column) -> Column:
    """Addresses formatted and joined with ``'; '`` in list order; ``''`` for an empty list."""
    return F.array_join(F.transform(F.coalesce(addresses, F.array()), address_text), "; ")


def address_book_text(book: Column) -> Column:
    """``'KIND: street, city, state zip'`` per map entry, in map order, joined with ``'; '``."""
    entries = F.map_entries(F.coalesce(book, F.create_map()))
    return F.array_join(F.transform(entries, lambda e: F.concat(
        F.upper(e.getField("key")), F.lit(": "), address_text(e.getField("value")))), "; ")


def fan_out_records(first: Column, last: Column, addresses: Column, copies: int = 3) -> Column:
    """Map ``record_1..record_n`` -> (full_name, formatted addresses).

    A row with a null address or address field cannot be formatted and gives
    an empty map.
    """
    addrs = F.coalesce(addresses, F.array())
    record = F.struct(full_name(first, last).alias("full_name"),
                      F.transform(addrs, address_text).alias("addresses"))
    pairs = []
    for i in range(1, copies + 1):
        pairs += [F.lit(f"record_{i}"), record]
    ok = F.forall(addrs, address_complete) & first.isNotNull() & last.isNotNull()
    empty = F.create_map().cast("map<string,struct<full_name:string,addresses:array<string>>>")
    return F.when(ok, F.create_map(*pairs)).otherwise(empty)

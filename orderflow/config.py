"""Marketplace specifications and value sets shared by all jobs.

A marketplace is data, not code: its name, the header that carries its webhook
signature, and its shared secret. Adding one means adding an entry here.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Marketplace:
    name: str
    signature_header: str
    secret: str


# The two marketplaces, with their webhook signature headers and shared secrets.
PARIS = Marketplace("paris", "X-Paris-Signature", "whsec-paris-5c1e7a93d2")
MERCADOLIBRE = Marketplace("mercadolibre", "X-Signature", "whsec-ml-0b84f6e21a")
MARKETPLACES: tuple[Marketplace, ...] = (PARIS, MERCADOLIBRE)
MARKETPLACE_NAMES: tuple[str, ...] = tuple(m.name for m in MARKETPLACES)

# Accepted order statuses (data tests report anything else).
ORDER_STATUSES: tuple[str, ...] = ("pending", "confirmed", "shipped", "delivered", "cancelled")
# Statuses that count as synced for the SLA mart.
SYNCED_STATUSES: tuple[str, ...] = ("confirmed", "shipped", "delivered")
# Statuses of orders that are stuck when never synced.
STUCK_STATUSES: tuple[str, ...] = ("pending", "cancelled")
# ERP sale-order states that count as confirmed.
CONFIRMED_ERP_STATES: tuple[str, ...] = ("sale", "done")

# Note written into an ERP order once its marketplace reports delivery.
DELIVERED_MARKER = "[sync] marketplace status: delivered"

# Outbox retry policy: attempts before dead-lettering, and the backoff cap in seconds.
MAX_ATTEMPTS = 5
BACKOFF_CAP_SECONDS = 300
JITTER_SHARE = 0.25

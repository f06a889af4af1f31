"""carevault: governed analytics on sensitive clinical tables, as Spark jobs.

Deliveries are validated, deduplicated and encrypted into a curated zone;
reports are built without decrypting protected columns; role-gated views,
an append-only audit log and a plaintext leak scan guard access.
"""

__version__ = "0.1.0"

"""sealroll: column encryption, envelope keys and row-level access for Spark tables.

Sensitive columns are sealed with AES-GCM under per-scope data keys (DEKs).
DEKs are stored only wrapped under versioned key-encryption keys (KEKs) kept
in a key ring table. Readers see decrypted values only for rows they own,
through a view that joins the current ownership map or through a policy
(row filter plus decrypting mask) stored with the table. KEKs rotate by
re-wrapping the small DEK table; encrypted data files are never rewritten.

Everything is expressed with DataFrame operations and Spark built-in
functions, so Catalyst plans the joins, pushes filters into Parquet scans
and keeps encryption inside whole-stage code generation.
"""

__version__ = "0.1.0"

"""Verify secrets against stored digests, and encrypt and decrypt private notes.

Notes are encrypted with AES-256-GCM and stored as a 12-byte nonce, ciphertext and 16-byte tag. The key is the
SHA-256 of the owner's secret. MD5 and the unsalted key are used only for compatibility with existing
records; do not use them to store new passwords.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NONCE_AND_TAG_BYTES = 12 + 16


def secret_matches(secret: Column, digest: Column) -> Column:
    """Check whether the secret's lowercase hex MD5 equals the digest; false if either is null."""
    return F.coalesce(F.md5(secret) == digest, F.lit(False))


def _derive_note_key(secret: Column) -> Column:
    return F.unhex(F.sha2(secret, 256))


def encrypt_note(note: Column, secret: Column) -> Column:
    """Encrypt a note with a fresh random nonce."""
    return F.aes_encrypt(note, _derive_note_key(secret), F.lit("GCM"))


def decrypt_note(cipher: Column, secret: Column) -> Column:
    """Decrypt a note, returning null if it is missing, truncated, corrupt or encrypted with a different secret."""
    plaintext = F.try_aes_decrypt(cipher, _derive_note_key(secret), F.lit("GCM"))
    return F.when(
        F.length(cipher) >= _NONCE_AND_TAG_BYTES,
        F.make_valid_utf8(plaintext.cast("string")),
    )

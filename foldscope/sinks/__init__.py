"""Writers: exact-name report files, missing-id reports and atomically replaced tables."""

__all__ = []

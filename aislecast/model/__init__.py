"""The demand model, and the analyses that fit, compare and explain it."""

-- The only letters whose case a pattern or a match key ignores.
'ABCDEFGHIJKLMNOPQRSTUVWXYZ'

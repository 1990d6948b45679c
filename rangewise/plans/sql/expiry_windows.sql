-- Expiry windows.
SELECT * FROM expiry_windows

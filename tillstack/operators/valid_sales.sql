-- Deduplicated, valid non-return lines, uncleaned.
SELECT * FROM valid

-- Deduplicated return lines, uncleaned.
SELECT * FROM flagged WHERE is_return = 1

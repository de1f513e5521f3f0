-- How many labelled readings of each kind the two detectors with a fixed threshold flag.
WITH peaks AS (
    SELECT fault_kind, max(z_score) AS peak
    FROM device_scores JOIN reading_labels USING (reading_id)
    WHERE fault_kind IS NOT NULL
    GROUP BY reading_id, fault_kind
)
SELECT fault_kind, detector, count(*) AS labelled, count(*) FILTER (peak > threshold) AS flagged,
    flagged / labelled AS flagged_share
FROM peaks, (VALUES ('SPC_3SIGMA', 3), ('Z_SCORE_OUTLIER', 3.5)) detectors(detector, threshold)
GROUP BY fault_kind, detector

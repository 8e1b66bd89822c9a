-- uses: usable_rides
SELECT DISTINCT * FROM usable_rides r
WHERE NOT EXISTS (
    SELECT 1 FROM usable_rides o
    WHERE o.service_day = r.service_day AND o.bpuic1 = r.bpuic1 AND o.bpuic2 = r.bpuic2
        AND o.start >= r.start AND o.start + o.duration <= r.start + r.duration AND o.duration < r.duration
)

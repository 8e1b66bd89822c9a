-- uses: all_rides
SELECT service_day, bpuic1, bpuic2, start, duration FROM all_rides WHERE bpuic1 <> bpuic2 AND duration >= 0

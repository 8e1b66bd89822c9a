-- uses: all_rides
SELECT ord1, ord2, service_day, bpuic1, bpuic2, start, duration FROM all_rides

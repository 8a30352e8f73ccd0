-- uses: build_hierarchical, build_direct
FROM build_hierarchical UNION ALL FROM build_direct
